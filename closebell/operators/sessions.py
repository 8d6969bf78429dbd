"""The trading calendar, derived from price data: a session is any date with at least one row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_sessions(prices: DataFrame) -> DataFrame:
    """Return one row per session: ``trade_date``, 1-based ``session_no`` and adjacent sessions.

    The result has at most a few hundred rows per year regardless of the number of tickers,
    so it is numbered in a single partition and given a broadcast hint.
    """
    date_window = Window.orderBy("trade_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sessions = (
        prices.select("trade_date")
        .distinct()
        .withColumns(
            {
                "session_no": F.row_number().over(date_window),
                "session_before": F.lag("trade_date").over(date_window),
                "session_after": F.lead("trade_date").over(date_window),
                "last_session": F.max("trade_date").over(unbounded_window),
                "session_count": F.count("trade_date")
                .over(unbounded_window)
                .cast("int"),
            }
        )
    )
    return F.broadcast(sessions)
