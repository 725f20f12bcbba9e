"""Markets suggested for misspelt cities and campaign names."""

import pytest

from reachbook.config import Market, RunConfig
from reachbook.operators.market_spelling import suggest_markets


def suggested(spark, cities, names=(), cfg=RunConfig(), **options):
    web = spark.createDataFrame([(c,) for c in cities], "city string")
    ads = spark.createDataFrame([(n,) for n in names], "campaign_name string")
    return {(r.source, r.value): (r.rows, r.market, r.written, r.edits) for r in suggest_markets(web, ads, cfg, **options).collect()}


def test_misspelt_names_get_their_market(spark):
    # Misspelt on purpose for the test.
    cities = ["Lousville", "Lousville", " DENVR ", "NewAlbany", "Paris", "", None, "Denver", "Añstin"]
    found = suggested(spark, cities, ["Leads | Lexngtn - Knee", "Brand", None])
    assert found == {
        ("web", "Lousville"): (2, "kentucky", "lousville", 1),
        ("web", " DENVR "): (1, "colorado", "denvr", 1),
        ("web", "NewAlbany"): (1, "ohio", "newalbany", 1),
        ("web", "Paris"): (1, None, None, None),
        ("web", ""): (1, None, None, None),
        ("web", None): (1, None, None, None),
        ("ads", "Leads | Lexngtn - Knee"): (1, "kentucky", "lexngtn", 2),
        ("ads", "Brand"): (1, None, None, None),
        ("ads", None): (1, None, None, None),
    }


def test_whole_words_leave_more_to_suggest(spark):
    # With tokens inside words this spelling counts as Colorado, by its first two letters.
    assert suggested(spark, ["Colombus"]) == {}
    found = suggested(spark, ["Colombus"], cfg=RunConfig(whole_word_markets=True))
    assert found == {("web", "Colombus"): (1, "ohio", "colombus", 1)}


def test_ties_go_to_the_first_market_and_no_tokens_suggest_nothing(spark):
    markets = (Market("north", ("Marlow",)), Market("south", ("Barlow",)), Market("west", ("Harlow",), planned=True))
    assert suggested(spark, ["Harlow"], cfg=RunConfig(markets=markets)) == {("web", "Harlow"): (1, "north", "harlow", 1)}
    assert suggested(spark, ["Harlow"], cfg=RunConfig(markets=markets[2:])) == {("web", "Harlow"): (1, None, None, None)}
    with pytest.raises(ValueError):
        suggested(spark, ["Harlow"], letters_per_edit=2)
