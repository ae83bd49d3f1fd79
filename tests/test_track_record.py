"""Returns as known that evening, gains and chance, on small made-up tables with rows worked out by hand."""

import datetime as dt
import random

import pytest

from panelcast.operators.vintages import point_in_time_returns
from panelcast.sources.tables import DAILY_BARS_SCHEMA, PREDICTIONS_SCHEMA


def day(n):
    return dt.date(2024, 3, n)


def test_later_corrections_change_only_the_final_return(spark):
    def bar(date, close, seen, hour=20):
        return ("AA", "Stocks", day(date), None, None, None, close, None, dt.datetime(2024, 3, seen, hour, tzinfo=dt.timezone.utc))

    rows = [bar(4, 10.0, 4), bar(4, 20.0, 6),          # corrected two days later
            bar(5, None, 5), bar(5, 12.0, 7),          # unknown on its own evening
            bar(6, 15.0, 6), bar(6, 15.0, 6),          # an exact repeat
            bar(7, float("nan"), 7), bar(7, 9.0, 7, 23),  # the later row of one evening counts
            bar(8, 18.0, 8), bar(8, None, 9)]          # withdrawn a day later
    found = point_in_time_returns(spark.createDataFrame(rows, DAILY_BARS_SCHEMA)).orderBy("date").collect()
    assert [tuple(r)[1:3] for r in found] == [(day(4), None), (day(6), day(4)), (day(7), day(6)), (day(8), day(7))]
    # On the 6th, the close of the 4th was known as 20 already.
    assert [r.known_return for r in found] == [None, pytest.approx(15 / 20 - 1), pytest.approx(9 / 15 - 1), pytest.approx(18 / 9 - 1)]
    assert [r.final_return for r in found] == [None, pytest.approx(15 / 20 - 1), pytest.approx(9 / 15 - 1), None]


def delivered(ticker, date, close, seen):
    """A made-up delivery of a stock's close on day ``seen``, a date or None."""
    return (ticker, "Stocks", date, None, None, None, close, None, seen and dt.datetime.combine(seen, dt.time(20), dt.timezone.utc))


def test_each_return_follows_from_what_was_delivered_by_then(spark):
    turn, rows = random.Random(5), []
    for ticker in "ABCD":
        for n in range(1, 29):
            # A is on time, B is corrected and withdrawn often, C is late, D is both.
            days = {n} if ticker == "A" else {n + turn.choice([0, 0, 1, 2, 5] if ticker == "B" else [0, 1, 1, 3]) for _ in range(turn.choice([1, 2, 3]))}
            rows += [delivered(ticker, day(n), turn.choice([None, 2.0, 3.0, 5.0, 0.0] if ticker in "BD" else [2.0, 3.0]), day(1) + dt.timedelta(d - 1)) for d in days]

    def close(ticker, date, evening):
        seen = [(r[8].date(), r[6]) for r in rows if r[0] == ticker and r[2] == date and r[8].date() <= evening]
        return max(seen, key=lambda x: x[0])[1] if seen else None

    def change(a, b):
        return None if a is None or not b else pytest.approx(a / b - 1)

    expected = {}
    for ticker, date in {(r[0], r[2]) for r in rows}:
        if close(ticker, date, date) is not None:
            before = max((d for t, d in {(r[0], r[2]) for r in rows} if t == ticker and d < date and close(t, d, date) is not None), default=None)
            known = before and change(close(ticker, date, date), close(ticker, before, date))
            expected[ticker, date] = (before, known, before and change(close(ticker, date, dt.date.max), close(ticker, before, dt.date.max)))
    found = point_in_time_returns(spark.createDataFrame(rows + rows[:9], DAILY_BARS_SCHEMA)).collect()
    assert len(found) == len(expected) and {(r.ticker, r.date): tuple(r)[2:] for r in found} == expected


def test_bars_without_a_ticker_date_or_time_of_delivery(spark):
    rows = [delivered(None, day(4), 2.0, day(4)), delivered(None, day(5), 3.0, day(5)), delivered("A", None, 9.0, day(4)),
            delivered("A", day(4), 2.0, day(4)), delivered("A", day(5), 3.0, None), delivered("A", day(6), 4.0, day(6))]
    found = point_in_time_returns(spark.createDataFrame(rows, DAILY_BARS_SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [("A", day(4), None, None, None), ("A", day(6), day(4), 1.0, 1.0), (None, day(4), None, None, None), (None, day(5), None, None, None)]
    assert point_in_time_returns(spark.createDataFrame([], DAILY_BARS_SCHEMA)).count() == 0


def test_bars_are_read_and_shuffled_once_for_all_returns(spark, tmp_path):
    spark.createDataFrame([delivered("A", day(n), float(n), day(n)) for n in range(1, 9)], DAILY_BARS_SCHEMA).write.parquet(str(tmp_path / "bars"))
    found = point_in_time_returns(spark.read.parquet(str(tmp_path / "bars")))
    assert len(found.collect()) == 8
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def predictions(spark, runs):
    rows = [(run, "holdout", 0, "test", day(n), n, label, guess) for run, days in runs.items() for n, label, guess in days]
    return spark.createDataFrame(rows + rows[:1], PREDICTIONS_SCHEMA)
