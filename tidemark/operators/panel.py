"""Panel-level views of the clean bars: profile, universe, calendar, complete dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.members import map_portfolios
from tidemark.operators.returns import benchmark_symbols
from tidemark.sources.holdings import members_with_history


def panel_profile(raw_bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw and superseded deliveries, sessions, symbols, date range and missing cells."""
    raw_rows = raw_bars.select(F.count("*")).scalar()
    keys = raw_bars.select("symbol", "trade_date").distinct().select(F.count("*")).scalar()
    c = clean.agg(F.countDistinct("trade_date").alias("n_dates"),
                  F.countDistinct("symbol").alias("n_symbols"),
                  F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                  F.count("*").alias("_bars"))
    c = c.select("*", raw_rows.alias("raw_rows"), keys.alias("_keys"))
    return c.select(
        "raw_rows", (F.col("raw_rows") - F.col("_keys")).alias("duplicate_key_rows"),
        "n_dates", "n_symbols", "first_date", "last_date",
        (F.col("n_dates") * F.col("n_symbols") - F.col("_bars")).alias("missing_cells"))


def select_universe(clean: DataFrame, holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Clean bars of every held symbol plus the benchmark."""
    universe = holdings.select("symbol").unionByName(benchmark_symbols(instruments)).distinct()
    return clean.join(universe, "symbol", "left_semi")


def trading_calendar(clean: DataFrame) -> DataFrame:
    """Monday–Friday dates from the first to the last clean session, with bars per date."""
    span = clean.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("trade_date")).where(
        F.weekday("trade_date") < 5)
    counts = clean.groupBy("trade_date").agg(F.count("*").alias("n"))
    return days.join(counts, "trade_date", "left").select(
        "trade_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_symbols"))


def complete_dates(clean: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per portfolio, the sessions on which every member with history has a clean bar."""
    members = members_with_history(holdings, clean).withColumn("weight", F.lit(1.0))
    present = clean.select("symbol", "trade_date", F.lit(1.0).alias("r"))
    years = map_portfolios(members, present, lambda symbols, w, days, r: (len(symbols), days), "n_members long, day array<int>")
    return (years.select("portfolio_id", "n_members", F.explode("day").alias("day"))
            .select("portfolio_id", F.date_from_unix_date("day").alias("trade_date"), "n_members"))


def reference_check(raw_bars: DataFrame, clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw symbols missing from the security master, and clean bars outside listing dates."""
    known = instruments.select("symbol").distinct()
    unknown = (raw_bars.join(known, "symbol", "left_anti").groupBy("symbol")
               .agg(F.count("*").alias("rows")).withColumn("issue", F.lit("unknown_symbol")))
    listing = instruments.select("symbol", "listed_on", "delisted_on")
    outside = (clean.join(listing, "symbol")
               .where((F.col("trade_date") < F.col("listed_on"))
                      | (F.col("trade_date") >= F.col("delisted_on")))
               .groupBy("symbol").agg(F.count("*").alias("rows"))
               .withColumn("issue", F.lit("outside_listing")))
    return unknown.unionByName(outside).select("symbol", "issue", "rows")


def listing_coverage(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per listed symbol: sessions between listing and delisting, and those with a clean bar.

    Sessions are those of :func:`trading_calendar`. Each calendar day gets the
    number of sessions before it, so a listing's sessions are the difference of
    two look-ups by date; there is one row per day of the span, which is small
    enough to broadcast. A symbol without a listing date has no expected
    sessions; repeated master rows of a symbol count as one, from the earliest
    listing to the latest delisting.
    """
    end = F.max(F.coalesce("delisted_on", F.lit("9999-12-31").cast("date")))
    listed = instruments.groupBy("symbol").agg(F.min("listed_on").alias("listed_on"), end.alias("_end"))
    first, end_of_all = clean.select(F.min("trade_date")).scalar(), clean.select(F.date_add(F.max("trade_date"), 1)).scalar()
    sessions = trading_calendar(clean).select(F.col("trade_date").alias("day"), F.lit(1).alias("one"))
    span = clean.agg(F.sequence(F.min("trade_date"), F.date_add(F.max("trade_date"), 1)).alias("days"))
    days = span.select(F.explode("days").alias("day")).join(sessions, "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counts = days.select("day", F.coalesce(F.sum("one").over(before), F.lit(0)).alias("n"))
    within = lambda date: F.greatest(F.least(F.col(date), end_of_all), first)
    expected = (listed.select("symbol", "listed_on", within("listed_on").alias("_from"), within("_end").alias("_to"))
                .join(F.broadcast(counts.select(F.col("day").alias("_from"), F.col("n").alias("n_from"))), "_from", "left")
                .join(F.broadcast(counts.select(F.col("day").alias("_to"), F.col("n").alias("n_to"))), "_to", "left"))
    covered = (clean.join(listed, "symbol").where(F.col("trade_date").between(F.col("listed_on"), F.date_sub("_end", 1)))
               .groupBy("symbol").agg(F.count("*").alias("covered")))
    n = F.when(F.col("listed_on").isNotNull(), F.greatest(F.col("n_to") - F.col("n_from"), F.lit(0)))
    found = expected.join(covered, "symbol", "left").select(
        "symbol", F.coalesce(n, F.lit(0)).cast("bigint").alias("expected"), F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"))
    return found.select("*", (F.col("expected") - F.col("covered")).alias("missing"),
                        F.try_divide("covered", "expected").alias("coverage"))
