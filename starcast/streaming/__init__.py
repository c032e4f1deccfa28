"""Structured Streaming jobs over the rating feed, score requests and incoming files.

Each job processes the data that arrived since its last run on the same output folder, updates its tables there and
returns them. Results are independent of restarts, micro-batch boundaries and arrival order.

Late events are never dropped, so there is no watermark. All state is kept in the saved tables, and the streaming
queries themselves are stateless.
"""
