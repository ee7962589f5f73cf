"""Per-order allocation state for streams (runs in Python workers).

Kept free of this package's other modules so its code can be shipped to
executors by value.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, LongType, StructField, StructType, TimestampType

ALLOCATED_SCHEMA = StructType([
    StructField("order_detail_id", LongType()), StructField("order_id", LongType()),
    StructField("create_time", TimestampType()), StructField("sku_id", LongType()),
    StructField("ingest_time", TimestampType()),
    StructField("final_detail_amount", DecimalType(18, 2)), StructField("closes_order", BooleanType()),
])
#: A block holds the orders whose ids agree in all but their last ``BLOCK_BITS`` bits.
BLOCK_BITS = 11
# Per order of a block: lines seen, running line value and running shares (cents), closed flag, and
# when its sums are no longer needed (epoch milliseconds of event time).
ALLOCATION_STATE = StructType([StructField("orders", ArrayType(StructType([
    StructField("order_id", LongType()), StructField("seen", LongType()), StructField("run_line", LongType()),
    StructField("run_share", LongType()), StructField("closed", BooleanType()), StructField("until", LongType()),
])))])
KEEP_MS = 3_600_000


def _cents(value) -> int | None:
    if value is None or pd.isna(value):
        return None
    return int((value * 100).to_integral_value()) if hasattr(value, "to_integral_value") else int(round(value * 100))


def allocate_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Allocate the newly arrived lines of a block's orders, continuing each order's running sums.

    Lines are taken in arrival order (micro-batch, then line id).  The rule
    is the batch rule: proportional share in cents rounded half up; the
    line whose running value reaches the original total (and is non-zero,
    or the order's first line) takes the paid total minus earlier shares.
    An order's sums are dropped once the watermark passes its creation time
    plus the allowed delay; the state times out with its last order.
    """
    if state.hasTimedOut:
        state.remove()
        return
    now = state.getCurrentWatermarkMs() if state.exists else 0
    sums = {order_id: rest for order_id, *rest in (state.get[0] if state.exists else []) if rest[-1] > now}
    frame = pd.concat(list(batches)).sort_values("order_detail_id")
    out = []
    for row in frame.itertuples(index=False):
        seen, run_line, run_share, closed, until = sums.get(row.order_id, (0, 0, 0, False, now + 1))
        line = None if pd.isna(row.sku_price) or pd.isna(row.sku_num) else _cents(row.sku_price) * int(row.sku_num)
        orig, paid = _cents(row.original_total_amount), _cents(row.final_total_amount)
        if line is None or orig is None or paid is None:
            share = None
        elif line == 0:
            share = 0
        elif orig == 0:
            share = None
        else:
            share = (2 * line * paid + orig) // (2 * orig)
        first = seen == 0
        run_line += line or 0
        closes = (not closed and orig is not None and run_line == orig and (line != 0 or first))
        amount = share if not closes else None if paid is None else paid - run_share
        run_share += share or 0
        closed = closed or closes
        until = max(until, int(row.create_time.timestamp() * 1000) + KEEP_MS)
        sums[row.order_id] = (seen + 1, run_line, run_share, closed, until)
        out.append((row.order_detail_id, row.order_id, row.create_time, row.sku_id, row.ingest_time,
                    None if amount is None else decimal.Decimal(amount) / 100, bool(closes)))
    state.update(([(int(order_id), *rest) for order_id, rest in sums.items()],))
    state.setTimeoutTimestamp(max(rest[-1] for rest in sums.values()))
    yield pd.DataFrame(out, columns=[f.name for f in ALLOCATED_SCHEMA.fields])
