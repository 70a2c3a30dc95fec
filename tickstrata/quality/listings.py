"""Entity resolution for tickers that refer to the same listing.

Two tickers are linked if they have identical bars on several days, and a listing is a connected
component of those links. A self-join on bars would be quadratic in the number of tickers per bar,
so pairs are only enumerated for bars shared by few tickers:

1. The tickers sharing a bar are compared with one representative, which groups exact duplicates.
   After this step, only bars shared by multiple groups matter.
2. Rare bars are self-joined, which finds every link that involves a rare bar.
3. Frequent bars, such as a broken feed's placeholders, are combined per ticker instead. Tickers
   sharing a combination of enough days are all linked, so each needs one edge to a representative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    struct,
    when,
)

from tickstrata.functions.dates import to_calendar_date
from tickstrata.functions.numbers import is_positive
from tickstrata.functions.statistics import varies
from tickstrata.operators.components import connected_components
from tickstrata.operators.joins import join_lookup
from tickstrata.plans import history
from tickstrata.sinks.scratch import materialize

BAR_KEY = ["day", "open", "close", "volume"]
PAIR_KEY = ["one", "other"]


def group_tickers_by_listing(
    prices: DataFrame, min_days: int = 3, rare_bar_max_tickers: int = 16
) -> DataFrame:
    """Return each ticker with its listing's ``group_ticker`` (minimum ticker) and ``group_size``.

    ``rare_bar_max_tickers`` selects the matching strategy and does not affect the result.
    """
    traded_bars = prices.filter(
        history.is_valid_bar() & is_positive("open") & (col("volume") > 0)
    )
    shared_bars = materialize(_find_shared_bars(traded_bars))

    initial_matches = shared_bars.select("first_holder", "ticker", "bar.day").toDF(
        *PAIR_KEY, "day"
    )
    groups = connected_components(
        _find_linked_pairs(initial_matches, min_days), *PAIR_KEY
    )

    multi_group_bars = materialize(
        _find_multi_group_holders(
            _with_group(shared_bars.drop("first_holder"), groups), "bar"
        )
    )
    if not multi_group_bars.isEmpty():
        is_rare = col("n_holders") <= rare_bar_max_tickers
        rare_bars = multi_group_bars.filter(is_rare)
        frequent_bars = multi_group_bars.filter(~is_rare)
        links = _find_links_from_rare_bars(rare_bars, frequent_bars, min_days)
        links = links.union(_find_links_from_frequent_bars(frequent_bars, min_days))
        groups = connected_components(links.union(groups), *PAIR_KEY)

    members = _with_group(traded_bars.select("ticker").distinct(), groups)
    group_sizes = groups.groupBy("root").count().toDF("group_ticker", "group_size")
    members_with_size = join_lookup(members, group_sizes, "group_ticker").fillna(
        {"group_size": 1}
    )
    return members_with_size.select("ticker", "group_ticker", "group_size")


def _find_shared_bars(traded_bars: DataFrame) -> DataFrame:
    """Return one row per bar and ticker for the few bars shared by multiple tickers."""
    ticker_bars = traded_bars.withColumn("day", to_calendar_date("date")).select(
        "ticker", *BAR_KEY
    )
    min_ticker = when(varies("ticker"), F.min("ticker")).alias("first_holder")
    shared_keys = materialize(
        ticker_bars.groupBy(*BAR_KEY).agg(min_ticker).dropna(subset="first_holder")
    )
    shared_bars = ticker_bars.join(shared_keys, BAR_KEY).distinct()
    return shared_bars.select("ticker", struct(*BAR_KEY).alias("bar"), "first_holder")


def _find_linked_pairs(matches: DataFrame, min_days: int) -> DataFrame:
    """Return the ticker pairs that match on at least ``min_days`` distinct days."""
    day_counts = matches.groupBy(*PAIR_KEY).agg(count_distinct("day").alias("days"))
    return day_counts.filter(col("days") >= min_days).select(*PAIR_KEY)


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = join_lookup(df, groups.withColumnRenamed("node", "ticker"), "ticker")
    return joined.withColumn("group_ticker", coalesce("root", "ticker")).drop("root")


def _find_multi_group_holders(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key spans multiple groups, adding ``n_holders`` and ``first_group``."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("n_holders"),
        when(varies("group_ticker"), F.min("group_ticker")).alias("first_group"),
    )
    return join_lookup(df, key_stats.dropna(subset="first_group"), key, "inner")


def _find_links_from_rare_bars(
    rare_bars: DataFrame, frequent_bars: DataFrame, min_days: int
) -> DataFrame:
    """Link tickers that share a rare bar, also counting their frequent bars toward ``min_days``."""
    left_bars = rare_bars.select("bar", "ticker", "group_ticker").toDF(
        "bar", "one", "its_group"
    )
    rare_matches = (
        left_bars.join(
            rare_bars.select("bar", col("ticker").alias("other"), "group_ticker"), "bar"
        )
        .filter((col("one") < col("other")) & (col("its_group") != col("group_ticker")))
        .select(*PAIR_KEY, "bar.day")
    )
    frequent_matches = (
        rare_matches.select(*PAIR_KEY)
        .distinct()
        .join(frequent_bars.select(col("ticker").alias("one"), "bar"), "one")
        .join(
            frequent_bars.select(col("ticker").alias("other"), "bar"),
            ["other", "bar"],
            "left_semi",
        )
        .select(*PAIR_KEY, "bar.day")
    )
    return _find_linked_pairs(rare_matches.union(frequent_matches), min_days)


def _find_links_from_frequent_bars(
    frequent_bars: DataFrame, min_days: int
) -> DataFrame:
    """Link tickers that share frequent bars on at least ``min_days`` days.

    Each iteration extends the combinations by one later bar and prunes those in only one group.
    The cost per ticker depends on its own frequent bars, not on how many tickers share them.
    """
    combinations = frequent_bars.withColumn("bars", array("bar")).drop("bar")
    for _ in range(min_days - 1):
        candidates = (
            combinations.join(frequent_bars.select("ticker", "bar"), "ticker")
            .filter(col("bar.day") > element_at("bars", -1)["day"])
            .select(
                "ticker", "group_ticker", array_append("bars", col("bar")).alias("bars")
            )
        )
        combinations = materialize(_find_multi_group_holders(candidates, "bars"))
    return combinations.select("ticker", "first_group").toDF(*PAIR_KEY)
