"""Structured Streaming versions of ingest, counting and scoring."""

from redeemkit.streaming.jobs import (
    offline_stream_ingest,
    online_stream_activity,
    request_stream_scoring,
    streaming_merchant_features,
    streaming_segment_counts,
    streaming_user_features,
)
from redeemkit.streaming.receipts import receipt_merge_stream, request_redemption_stream

__all__ = [
    "offline_stream_ingest",
    "online_stream_activity",
    "receipt_merge_stream",
    "request_redemption_stream",
    "request_stream_scoring",
    "streaming_merchant_features",
    "streaming_segment_counts",
    "streaming_user_features",
]
