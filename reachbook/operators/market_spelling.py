"""Likeliest market of cities and campaign names that no market token matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachbook.config import UNCLASSIFIED, RunConfig
from reachbook.functions.expressions import classify_market

#: State codes and other short tokens are one letter away from too many words.
LEAST_LETTERS = 5


def _letter_pairs(text: str) -> list[str]:
    return sorted({text[i : i + 2] for i in range(len(text) - 1)})


def _word_runs(value: Column, longest: int) -> Column:
    """Every run of up to ``longest`` words of ``value`` in lower case, joined by single spaces."""
    words = F.regexp_extract_all(F.lower(value), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    runs = [F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, n), " ")) for n in range(1, longest + 1)]
    return F.array_distinct(F.concat(*runs))


def suggest_markets(web_main: DataFrame, staged_ads: DataFrame, cfg: RunConfig, letters_per_edit: int = 4) -> DataFrame:
    """Every unmatched city and campaign name with its row count and the market whose token it seems to misspell.

    A run of words may differ from a token by one inserted, deleted or replaced letter for every
    ``letters_per_edit`` letters of the token. Such spellings always share two neighbouring letters
    with it, so only runs that do are compared. The smallest share of changed letters wins, then the
    first token in market priority. ``market``, ``token``, ``written`` and ``edits`` are null where
    nothing is near, as for a null value.
    """
    if letters_per_edit < 3:
        raise ValueError("letters_per_edit must be at least 3, or near spellings may share no two neighbouring letters")
    tokens = [(market.id, token.lower()) for market in cfg.markets if not market.planned for token in market.tokens]
    tokens = [(place, *token) for place, token in enumerate(tokens) if len(token[1]) >= LEAST_LETTERS]
    pairs = web_main.sparkSession.createDataFrame(
        [(pair, *token) for token in tokens for pair in _letter_pairs(token[2])],
        "pair string, priority int, market string, token string",
    )
    web = web_main.select(F.lit("web").alias("source"), F.col("city").alias("value"))
    ads = staged_ads.select(F.lit("ads").alias("source"), F.col("campaign_name").alias("value"))
    unmatched = (
        web.unionByName(ads)
        .where(classify_market("value", cfg.markets, cfg.whole_word_markets) == UNCLASSIFIED)
        .groupBy("source", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    longest = max((token.count(" ") + 1 for _, _, token in tokens), default=1)
    starts = F.sequence(F.lit(1), F.greatest(F.length("written") - 1, F.lit(1)))
    edits = F.levenshtein("written", "token")
    near = F.struct(
        (edits / F.length("token")).alias("share"), "priority", "written", "market", "token", edits.alias("edits")
    )
    return (
        unmatched.select("*", F.explode_outer(_word_runs(F.col("value"), longest)).alias("written"))
        .select("*", F.explode_outer(F.array_distinct(F.transform(starts, lambda i: F.substr("written", i, F.lit(2))))).alias("pair"))
        # The tokens are part of the configuration.
        .join(F.broadcast(pairs), "pair", "left")
        .groupBy("source", "value", "rows")
        .agg(F.min(F.when(edits * letters_per_edit <= F.length("token"), near)).alias("near"))
        .select("source", "value", "rows", "near.market", "near.token", "near.written", "near.edits")
    )
