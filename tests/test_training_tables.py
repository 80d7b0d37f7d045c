"""Training tables, drift, purchase points and combined feeds on small made-up rows."""

import datetime as dt

from cardlake.operators import profiles
from cardlake.operators.layers import to_bronze, to_silver
from tests.helpers import  raw_frame, raw_row


def at(hour, day=1):
    return f"2024-01-{day:02d}T{hour:02d}:00:00+00:00"


def landed(hour, day=1):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_purchase_points_count_cards_hit_within_the_window(spark):
    rows = [
        raw_row(card_id="hit", event_time_utc=at(1)), raw_row(card_id="hit", event_time_utc=at(1), merchant="SHOP "),
        raw_row(card_id="hit", event_time_utc=at(1, day=31), merchant="Elsewhere", is_high_risk=1),
        raw_row(card_id="same day", event_time_utc=at(1), is_high_risk=1),
        raw_row(card_id="quiet", event_time_utc=at(1), merchant=None),
    ]
    silver = to_silver(to_bronze(raw_frame(spark, rows)))
    first = dt.date(2024, 1, 1)
    found = {(row[0], row[1]): tuple(row)[2:] for row in profiles.common_purchase_points(silver).collect()}
    assert found[("shop", first)] == (2, 1, 1 / 2, 1 / 3)
    assert found[(None, first)] == (1, 0, 0.0, 1 / 3)
    assert found[("elsewhere", dt.date(2024, 1, 31))] == (1, 0, 0.0, 0.0)
    shorter = profiles.common_purchase_points(silver, days=29).where("merchant_key = 'shop'").first()
    assert shorter.hit_cards == 0
