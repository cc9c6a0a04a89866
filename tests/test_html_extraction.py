"""Page extraction on small pages written for the test (the listings in them are made up)."""

import datetime as dt

import pyarrow as pa
import pytest

from homeledger.operators import extract as X
from homeledger.operators.html_pass import read_selectors
from homeledger.schemas import PAGE_SCHEMA
from homeledger.sources.tables import read_table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def selectors(spark, sf001):
    return read_selectors(read_table(spark, sf001, "page_selectors"))


def _details(spark, selectors, bodies):
    rows = [(i, f"https://x/{i}", f"<html><body>{b}</body></html>", "detail", None, T0) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    return {r["page_id"]: r for r in X.read_detail_fields(df, selectors).collect()}


def _container(inner):
    return f'<div class="pd-main">{inner}</div>'


def _gallery(*srcset_lists):
    items = "".join(
        "<li><picture>" + "".join(f'<source srcset="{s}">' for s in srcsets) + "</picture></li>\n"
        for srcsets in srcset_lists
    )
    return f'<ol aria-label="Property photos">{items}</ol>'


def test_gallery_pictures(spark, selectors):
    pages = [
        _container(_gallery(["/1024/b.jpg 1024w"], ["/1024/a.jpg"], ["/1024/b.jpg"])),
        _container(_gallery(["/480/a.jpg 480w, /1024/a.jpg 1024w"])),
        _container(_gallery(["/a.jpg 1024w"])),
        _container(_gallery(["/480/x10245.jpg"])),
        _container(_gallery(["/1024/a.jpg:p"], ["/1024/a.jpg"])),
        _container(_gallery(["/1024/a.jpg, /2048/a.jpg 2x"])),
        _container(_gallery([""], ["  /1024/c.jpg"])),
        _container("<p>no gallery</p>"),
        "<p>no container</p>",
    ]
    got = _details(spark, selectors, pages)
    assert [got[i]["pictures"] for i in range(len(pages))] == [
        ["/1024/b.jpg", "/1024/a.jpg"],
        [],
        [],
        ["/480/x10245.jpg"],
        ["/1024/a.jpg:p", "/1024/a.jpg"],
        ["/1024/a.jpg,"],
        ["/1024/c.jpg"],
        None,
        None,
    ]


def _features(*items):
    return '<ul class="pd-features pd-row">' + "".join(f"<li>{i}</li>\n" for i in items) + "</ul>"


def test_room_counts(spark, selectors):
    pages = [
        _container(_features("3 Beds", "2 baths", "1 reception")),
        _container(_features("Studio", "1 bath")),
        _container(_features("2 beds", "Double bedroom")),
        _container(_features("2 bed 1 bath")),
        _container(_features("<b>2</b> <b>beds</b>")),
        _container("<p>no list</p>"),
        _container(_features("<svg><path d='M0'/></svg>4 Beds")),
    ]
    got = _details(spark, selectors, pages)
    rooms = [(got[i]["bedrooms"], got[i]["bathrooms"], got[i]["receptions"]) for i in range(len(pages))]
    assert rooms == [
        ("3", "2", "1"),
        (None, "1", None),
        ("double", None, None),
        ("2", None, None),
        ("2beds", None, None),
        (None, None, None),
        ("4", None, None),
    ]


def test_price_ignores_decoys_and_comments(spark, selectors):
    decoy = '<div class="pd-similar"><p class="pd-price pd-price--large">&pound;1</p></div>'
    comment = '<!-- <p class="pd-price pd-price--large">0</p> -->'
    pages = [
        decoy + comment + _container('<p class="pd-price pd-price--large">&pound;&nbsp;669,000 </p>'),
        decoy + _container('<p class="pd-price">£5</p>'),
    ]
    got = _details(spark, selectors, pages)
    assert got[0]["price_text"] == "£\u00a0669,000 "
    assert got[1]["price_text"] is None


def test_tenure_block_and_clean_text(spark, selectors):
    tenure = '<ul class="pd-tenure"><li>Tenure: Leasehold (90 years)</li>\n  <li>Council tax band: b</li></ul>'
    glued = '<ul class="pd-tenure"><li>Tenure</li><li>Freehold</li><li>Council tax band</li><li>E</li></ul>'
    body = (
        "<div>Bright<b>flat</b><a href='/m'>map</a><button>Call</button></div>"
        "<p>near&nbsp;&nbsp;park &amp; shops</p><dialog><p>Cookies</p></dialog>"
        "<script>var x = '</p>';</script>"
    )
    pages = [_container(" " + tenure + " "), _container(glued), _container(body), "<p>none</p>"]
    got = _details(spark, selectors, pages)
    assert got[0]["tenure_text"] == "Tenure: Leasehold (90 years)\n  Council tax band: b"
    assert (got[0]["tenure"], got[0]["time_remaining_on_lease"], got[0]["council_tax_band"]) == ("Leasehold", "90", "b")
    assert got[1]["tenure_text"] == "TenureFreeholdCouncil tax bandE"
    assert (got[1]["tenure"], got[1]["council_tax_band"]) == ("FreeholdCouncil", "E")
    assert got[2]["text"] == "Bright flat near park & shops"
    assert got[2]["tenure_text"] is None and got[2]["tenure"] is None
    assert got[3]["text"] == "" and got[3]["has_container"] is False


def test_floor_plans(spark, selectors):
    def plans(*srcsets):
        pics = "".join(f'<picture class="fp-img"><source srcset="{s}"></picture>' for s in srcsets)
        return f'<div aria-label="Floor plan gallery">{pics}</div>'

    pages = [
        plans("/480/f.png:p 480w, /1200/f.png:p 1200w"),
        plans("/f.png:p 1200w", "/f.png 1200w"),
        plans("/1200/f.png 800w"),
        "<p>no plans</p>",
    ]
    got = _details(spark, selectors, pages)
    assert [got[i]["floor_plans"] for i in range(4)] == [["/480/f.png"], ["/f.png"], [], []]


def test_result_cards_in_order_without_decoys(spark, selectors):
    card = '<div class="lc-card x"><a href="{h}">View</a><p class="lc-summary-text">{d}</p><address>{a}</address></div>'
    html = (
        '<aside>' + card.format(h="/decoy", d="Sponsored", a="Nowhere") + "</aside>"
        '<div data-testid="search-results-main">'
        + card.format(h="/details/1/", d="Two beds", a="1 High St")
        + '<div class="lc-card"><p class="lc-summary-x">No link</p><address>2 Low\nRd</address></div>'
        + card.format(h="/details/3/?search_identifier=q", d="Flat", a="3&nbsp;Mill Ln")
        + "</div>"
    )
    df = spark.createDataFrame([(7, "u", html, "results", "Ambersea", T0)], PAGE_SCHEMA)
    rows = [tuple(r) for r in X.extract_result_cards(df, selectors).orderBy("pos").collect()]
    assert rows == [
        (7, 0, "1 High St", "Two beds", "/details/1/"),
        (7, 1, "2 Low\nRd", "No link", None),
        (7, 2, "3\u00a0Mill Ln", "Flat", "/details/3/?search_identifier=q"),
    ]


def test_every_real_page_parses(spark, sf001, selectors):
    from homeledger.sources.tables import read_pages

    pages = read_pages(spark, sf001)
    details = X.read_detail_fields(pages, selectors, 8)
    assert details.count() == pages.where("kind = 'detail'").count()
    assert X.extract_result_cards(pages, selectors, 8).count() > 0


def test_detail_price_changes_match_a_plain_window(spark, sf001, selectors):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from homeledger.sources.tables import read_pages

    details = X.read_detail_fields(read_pages(spark, sf001), selectors, 8).cache()
    w = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    plain = (
        details.select("url", "page_id", "fetched_at", "price_text")
        .withColumn("previous_price_text", F.lag("price_text").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where((F.col("_n") > 1) & ~F.col("price_text").eqNullSafe(F.col("previous_price_text")))
        .drop("_n")
    )
    for ranges in (1, 50):
        got = X.detail_price_changes(details, ranges)
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    assert plain.count() > 0


def test_tenure_separator_splits_glued_text(spark, selectors):
    from homeledger.operators.html_pass import PageReader, read_page_parts

    glued = '<div class="pd-main"><ul class="pd-tenure"><li>Tenure</li><li>Freehold</li></ul></div>'
    df = spark.createDataFrame([(1, "u", f"<html><body>{glued}</body></html>", "detail", None, T0)], PAGE_SCHEMA)
    spaced = read_page_parts(df, selectors, reader=PageReader(selectors, tenure_separator=" ")).first()
    assert spaced["tenure_text"] == "Tenure Freehold"
    assert read_page_parts(df, selectors).first()["tenure_text"] == "TenureFreehold"


def test_floor_plan_coverage_matches_a_direct_count(spark, sf001):
    from homeledger import jobs

    got = {r["area"]: r.asDict() for r in jobs.floor_plan_coverage_by_area(spark, sf001).collect()}
    fetches = jobs.extract_floor_plans(spark, sf001).join(
        jobs.latest_detail_pages(spark, sf001).select("page_id", "url"), "page_id"
    )
    plans = {r["url"]: len(r["floor_plans"]) > 0 for r in fetches.collect()}
    pages = read_table(spark, sf001, "listing_pages").where("kind = 'detail' AND search_location IS NOT NULL")
    newest = {}
    for r in pages.select("url", "search_location", "fetched_at", "page_id").collect():
        k = (r["fetched_at"], r["page_id"])
        if r["url"] not in newest or k > newest[r["url"]][0]:
            newest[r["url"]] = (k, r["search_location"])
    want = {}
    for r in jobs.latest_listing_per_link(spark, sf001).select("link").collect():
        area = newest.get(r["link"], (None, None))[1]
        row = want.setdefault(area, {"listings": 0, "with_detail_page": 0, "with_floor_plans": 0})
        row["listings"] += 1
        row["with_detail_page"] += r["link"] in plans
        row["with_floor_plans"] += plans.get(r["link"], False)
    assert set(got) == set(want)
    for area, row in want.items():
        assert {k: got[area][k] for k in row} == row
        assert got[area]["share"] == pytest.approx(row["with_floor_plans"] / row["listings"])
    assert sum(r["with_floor_plans"] for r in want.values()) > 0


def test_a_large_batch_of_pages_is_read_a_few_at_a_time(selectors):
    from homeledger.operators.html_pass import READ_BYTES, PageReader, _read_batches

    page = _container("<p>" + "x" * (READ_BYTES // 10) + "</p>")
    pages = [page] * 35 + [None, "", page * 20, page]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(39)), "kind": ["detail"] * 39, "html": pages})
    found = list(_read_batches(PageReader(selectors), ["page_id", "kind"])(iter([batch, batch.slice(0, 0)])))
    assert [i for b in found for i in b.column("page_id").to_pylist()] == list(range(39))
    assert max(b.num_rows for b in found) <= 12
    texts = [t for b in found for t in b.column("clean_parts").to_pylist()]
    assert texts[35:37] == [None, None] and texts[0] == texts[38] == "x" * (READ_BYTES // 10)


def test_the_tree_of_a_page_is_freed_once_it_is_read():
    import gc
    import weakref

    from homeledger.operators.html_pass import Element, parse_html

    class Watched(Element):
        __slots__ = ("__weakref__",)

    gc.disable()
    try:
        root = parse_html("<ul><li>a<li><b>b</b></ul>")
        last = Watched("p", {})
        root.children[0].children[0].children.append(last)
        alive = weakref.ref(last)
        del root, last
        assert alive() is None
    finally:
        gc.enable()
