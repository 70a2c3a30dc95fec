"""Event studies of abnormal ticker returns relative to the market basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lag, struct, when

from tickstrata.operators.joins import join_calendar
from tickstrata.plans import gold, history
from tickstrata.settings import INTEREST_RATE


def find_rate_changes(macro: DataFrame, min_change: float) -> DataFrame:
    """Return ``event_day`` and ``rate_change`` for rate hikes and cuts exceeding ``min_change``."""
    rates = history.daily_readings(macro.filter(col("series") == INTEREST_RATE))
    change = col("value") - lag("value").over(history.calendar_window())
    changes = rates.select(col("day").alias("event_day"), change.alias("rate_change"))
    return changes.filter(F.abs("rate_change") > min_change)


def compute_abnormal_returns(
    returns: DataFrame, events: DataFrame, n_sessions: int
) -> DataFrame:
    """Compute each ticker's return in excess of the basket before, on and after each event.

    ``events`` must have at most one row per ``event_day``; its columns are passed through. Each
    event maps to the first trading session on or after its date. Events outside the history and
    tickers with no return in that session produce no rows. The pre- and post-event sums each
    cover ``n_sessions`` market sessions and are null if the ticker has no returns in that window.

    The sums use per-ticker window functions, so overlapping events do not duplicate input rows.
    """
    if n_sessions < 1:
        raise ValueError("An event's window needs at least one session on each side.")
    abnormal = col("daily_return") - col("basket_return")
    window = Window.partitionBy("ticker").orderBy("session")
    pre_event = window.rangeBetween(-n_sessions, -1)
    post_event = window.rangeBetween(1, n_sessions)
    metrics = {
        "n_before": count(abnormal).over(pre_event),
        "abnormal_before": F.sum(abnormal).over(pre_event),
        "abnormal_on": abnormal,
        "n_after": count(abnormal).over(post_event),
        "abnormal_after": F.sum(abnormal).over(post_event),
    }
    calendar = _assign_events_to_sessions(gold.basket_returns(returns, "day"), events)
    with_metrics = join_calendar(returns, calendar, "day").withColumns(metrics)
    event_columns = events.drop("event_day").columns
    return with_metrics.select("ticker", *metrics, inline("events")).select(
        "event_day", "ticker", *event_columns, *metrics
    )


def _assign_events_to_sessions(baskets: DataFrame, events: DataFrame) -> DataFrame:
    """Number each trading ``session`` and collect the ``events`` since the previous one."""
    is_session = col("basket_return").isNotNull()
    session_count = count("basket_return").over(history.calendar_window())
    events_by_day = events.select(
        col("event_day").alias("day"), struct("*").alias("event")
    )
    return (
        baskets.join(events_by_day, "day", "full")
        .withColumn("begun", session_count)
        .filter(col("begun") > 0)
        .groupBy((col("begun") + (~is_session).cast("long")).alias("session"))
        .agg(
            F.max(when(is_session, col("day"))).alias("day"),
            F.max("basket_return").alias("basket_return"),
            collect_list("event").alias("events"),
        )
        .filter(col("day").isNotNull())
    )
