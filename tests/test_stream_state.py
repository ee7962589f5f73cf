"""State of neighbouring orders, kept together; all rows are made up for the tests."""

from decimal import Decimal

import pandas as pd

from shoplake.streaming.allocation_state import allocate_group
from shoplake.streaming.first_version_state import first_version


class _State:
    exists = hasTimedOut = False
    watermark = 0

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutTimestamp(self, value):
        self.timeout = value

    def getCurrentWatermarkMs(self):
        return self.watermark


def _versions(*rows):
    return pd.DataFrame([("order_info", *r, 0, f"image {r}") for r in rows],
                        columns=["table_name", "id", "partition", "offset", "ingest_micros", "row"]).assign(block=0)


def _passed(state, *frames):
    return sorted((r.id, r.partition, r.offset) for out in first_version(("order_info", 0), iter(frames), state) for r in out.itertuples())


def test_each_row_of_a_block_passes_once_in_its_first_version():
    state = _State()
    assert _passed(state, _versions((1, 0, 9), (2, 0, 5), (1, 0, 3)), _versions((2, 0, 4), (2047, 1, 1))) == [(1, 0, 3), (2, 0, 4), (2047, 1, 1)]
    assert _passed(state, _versions((1, 0, 1), (0, 0, 12), (2047, 0, 1))) == [(0, 0, 12)]
    assert _passed(state, _versions((0, 0, 2), (2, 0, 1))) == []
    assert _passed(_State(), _versions((-1, 0, 2), (-2048, 0, 3), (-1, 0, 1))) == [(-2048, 0, 3), (-1, 0, 1)]


def _lines(*rows):
    when = pd.Timestamp("2026-11-02")
    return pd.DataFrame([(line, order, created or when, 1, when, Decimal(price), 1, Decimal(total), Decimal(paid))
                         for line, order, price, total, paid, created in rows],
                        columns=["order_detail_id", "order_id", "create_time", "sku_id", "ingest_time", "sku_price", "sku_num",
                                 "original_total_amount", "final_total_amount"])


def _shares(state, *rows):
    return {r.order_detail_id: (r.final_detail_amount, r.closes_order)
            for out in allocate_group((0,), iter([_lines(*rows)]), state) for r in out.itertuples()}


def test_orders_of_a_block_keep_their_own_sums():
    state = _State()
    first = _shares(state, (1, 7, "10", "30", "10", None), (2, 8, "5", "5", "4", None), (3, 7, "10", "30", "10", None))
    assert first == {1: (Decimal("3.33"), False), 2: (Decimal("4"), True), 3: (Decimal("3.33"), False)}
    assert _shares(state, (4, 7, "10", "30", "10", None)) == {4: (Decimal("3.34"), True)}


def test_sums_of_orders_behind_the_watermark_are_dropped():
    state = _State()
    later = pd.Timestamp("2026-11-05")
    _shares(state, (1, 7, "10", "30", "10", None), (2, 8, "5", "9", "4", later))
    state.watermark = int(pd.Timestamp("2026-11-04").timestamp() * 1000)
    _shares(state, (3, 9, "5", "9", "4", later))
    assert sorted(order[0] for order in state.get[0]) == [8, 9]
    assert state.timeout == int(later.timestamp() * 1000) + 3_600_000
