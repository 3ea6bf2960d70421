"""Jobs over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from scourkit.operators.relational import conform_schema
from scourkit.plans import catalog, postings, shoppers, sightings, subtitles
from scourkit.sources.tables import POSTINGS_SCHEMA, SHOE_SCHEMA

AT = dt.datetime(2024, 5, 1, 9, 0)

# Company, title, location, reviews. "acme" and " ACME" are one company only
# after folding; the last count is above the largest int and counts as none.
POSTINGS = [
    ("acme", "data lead", "Orbri, WA", "1,200 reviews"),
    ("\n ACME ", "Data Lead", "Remote", "300 reviews"),
    ("acme", "Analyst", "Remote", "no reviews"),
    ("Beta Co", "Analyst", "Orbri, WA", "1,400 reviews"),
    ("Beta Co", "Tester", "Remote", "50 reviews"),
    ("Huge", "Tester", "Remote", "3000000000 reviews"),
]


@pytest.fixture()
def tables(spark, scratch):
    rows = [(i, title, company, place, reviews, f"job/{i}", AT) for i, (company, title, place, reviews) in enumerate(POSTINGS)]
    spark.createDataFrame(rows, POSTINGS_SCHEMA).write.parquet(f"{scratch}/postings.parquet")
    return scratch


def test_folded_report(spark, tables):
    """Acme has 1,500 in all and Beta Co 1,450. The titles: Data Lead 1,500,
    Analyst 1,400, Tester 50."""
    rows = {(r["name"], r["stats_type"], r["location"], r["count"], r["count_type"]) for r in postings.postings_report_fold(spark, tables).collect()}
    assert {(name.lower(), place.lower(), count, kind) for name, _, place, count, kind in rows} == {
        ("acme", "orbri, wa", 1200, "max"), ("acme", "remote", 300, "min"), ("data lead", "orbri, wa", 1200, "max"), ("data lead", "remote", 300, "min"),
    }


def test_monthly_extremes(spark, tables):
    """All rows are of May, so its leaders are those of the whole report."""
    rows = postings.postings_location_extremes_by_month(spark, tables).collect()
    assert {(r["month"], r["stats_type"], r["count_type"], r["name"].lower(), r["location"].lower(), r["count"]) for r in rows} == {
        (dt.date(2024, 5, 1), kind, end, name, place, count)
        for kind, name in (("company", "acme"), ("job", "data lead"))
        for end, place, count in (("max", "orbri, wa", 1200), ("min", "remote", 300))
    }


def test_monthly_extremes_agree_with_the_leading_company(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = postings.postings_location_extremes_by_month(spark, tables).where("stats_type = 'company'").collect()
    leaders = postings.monthly_leader_company(spark, tables).collect()
    expected = {(r["month"], end, r["Company"], r[f"{end}_location"], r[f"{end}_total"]) for r in leaders for end in ("max", "min")}
    assert expected and {(r["month"], r["count_type"], r["name"], r["location"], r["count"]) for r in rows} == expected


def test_case_keeping_leader_differs(spark, tables):
    """Kept apart by case, "Acme" has 1,200 and "ACME" 300, so Beta Co leads."""
    rows = postings.postings_report_preserve(spark, tables).collect()
    assert {(r["name"], r["count"], r["count_type"]) for r in rows if r["name"] == "Beta Co"} == {("Beta Co", 1400, "max"), ("Beta Co", 50, "min")}


def test_text_clean_up_does_not_shuffle(spark, tables):
    for job in (postings.fold_clean_text, postings.review_count_or_null):
        assert "Exchange" not in job(spark, tables)._jdf.queryExecution().toString()


def test_a_free_listing_has_no_ratio(spark, scratch):
    rows = [(1, "Running", "Glide", "10.00SAR", "0.00SAR", 1, 20, None, None), (2, "Running", "Glide", "30.00SAR", "20.00SAR", 1, 20, None, None)]
    spark.createDataFrame(rows, SHOE_SCHEMA).write.parquet(f"{scratch}/shoe_listings.parquet")
    assert {r["listing_id"]: r["ratio"] for r in catalog.discount_above_price(spark, scratch).collect()} == {1: None, 2: 1.5}


def test_columns_guessed_as_text_may_be_empty(spark):
    rows = spark.createDataFrame([(1, None)], "listing_id int, item_rating string")
    wanted = type(SHOE_SCHEMA)([f for f in SHOE_SCHEMA if f.name in rows.columns])
    assert tuple(conform_schema(rows, wanted, inferred=True).first()) == (1, None)
    with pytest.raises(Exception, match="holds text"):
        conform_schema(rows.na.fill("x"), wanted, inferred=True).collect()


def _scrapes(spark, scratch, rows):
    """Made-up scrapes: id, company, link and day of January (later days run on)."""
    at = lambda day: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day - 1)
    made = [(i, "Tester", company, "Remote", "5 reviews", link, at(day)) for i, company, link, day in rows]
    spark.createDataFrame(made, POSTINGS_SCHEMA).write.parquet(f"{scratch}/postings.parquet")
    return at


def test_a_job_opens_anew_only_after_more_than_the_gap(spark, scratch):
    at = _scrapes(spark, scratch, [(3, "Acme", "a", 62), (1, "Acme", "a", 1), (2, " acme", "b", 31), (1, "Acme", "a", 1), (4, None, "a", 5), (5, "Acme", "a", 62)])
    rows = sightings.job_openings(spark, scratch).orderBy("opening").collect()
    assert [(r["opening"], r["first_seen"], r["last_seen"], r["postings"]) for r in rows] == [(1, at(1), at(31), 2), (2, at(62), at(62), 2)]


def test_a_state_that_returns_is_a_new_version(spark, scratch):
    at = _scrapes(spark, scratch, [(1, "Acme", "a?x=1", 1), (2, "ACME", "a?x=2", 2), (3, "Beta", "a", 2), (4, None, "a", 3), (5, None, "a", 4), (6, "Acme", "a", 9), (7, "Acme", None, 9)])
    rows = sightings.posting_link_history(spark, scratch).orderBy("version").collect()
    assert [(r["version"], r["Company"], r["valid_from"], r["valid_to"], r["scrapes"]) for r in rows] == [
        (1, "Acme", at(1), at(2), 2), (2, "Beta", at(2), at(3), 1), (3, None, at(3), at(9), 2), (4, "Acme", at(9), None, 1),
    ]


def test_speeches_by_name(spark, scratch):
    # Made-up lines. "Note:" is no name in capitals, and "3RD:" starts with a digit.
    lines = [
        (1, 1, "ARYN: Stay here."), (1, 1, "ARYN: Stay here."), (2, 1, "- <i>DR. O'NEIL:</i> Go 12 now\n- ARYN : No!\nNote: really"),
        (3, 1, "He said ARYN: no"), (4, 1, "3RD: no"), (5, 1, None), (6, 2, "ÉVA:\nARYN: a <b\nBO: c> d"),
    ]
    spark.createDataFrame(lines, "line_id long, season int, text string").write.parquet(f"{scratch}/subtitle_lines.parquet")
    assert {tuple(r) for r in subtitles.subtitle_speaker_lines(spark, scratch).collect()} == {
        (1, "ARYN", 2, 5), (1, "DR. O'NEIL", 1, 2), (2, "ÉVA", 1, 0), (2, "ARYN", 1, 2),
    }


def test_products_join_colours_and_sizes(spark, scratch):
    rows = [
        (1, "Running ", "Glide Up for Men - Black, 43", None, "10.00SAR", 1, 20, None, None),
        (2, "Running", "glide  up for men - navy, 9.5", "7.00SAR", None, 1, 20, None, None),
        (3, "Running", "Glide Up for Men", None, None, 1, 20, None, None),
        (4, "Running", "Slip-On - Classic", "9.00SAR", "30.00SAR", 1, 20, None, None),
        (5, "Running", None, None, "1.00SAR", 1, 20, None, None),
    ]
    spark.createDataFrame(rows, SHOE_SCHEMA).write.parquet(f"{scratch}/shoe_listings.parquet")
    found = {r["product"]: r for r in catalog.catalog_products(spark, scratch).collect()}
    glide = found.pop("Glide Up for Men")
    assert (glide["item_category"], glide["listings"], glide["colours"], glide["sizes"]) == ("Running", 3, ["Black", "Navy"], ["43", "9.5"])
    assert [tuple(p) for p in glide["price_ranges"]] == [("SAR", 7.0, 10.0)]
    assert list(found) == ["Slip-On - Classic"] and found["Slip-On - Classic"]["colours"] == []


def test_segments_of_repeated_shoppers(spark):
    points = spark.createDataFrame([(i, 10 if i < 6 else 90, 5) for i in range(8)], "customer_id long, income int, score int")
    rows = shoppers.kmeans_segments(points, k=2).collect()
    assert {(r["customer_id"], r["segment"], r["centre_income"]) for r in rows} == {(i, int(i >= 6), 10.0 if i < 6 else 90.0) for i in range(8)}
