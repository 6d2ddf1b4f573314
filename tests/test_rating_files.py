"""Broken and odd lines of rating files."""

from datetime import datetime, timezone

from quarry.plans.rating_files import load_rating_lines, read_rating_lines
from quarry.sources.tables import SCHEMAS, read_table

LINES = {
    "12::34::5::1700000000": None,
    "12::034::5::1700000000::web::x": None,
    "::34::5": None,
    "12::34::5::": None,
    "": "blank line",
    "  ": "blank line",
    "12::34": "too few fields",
    "12,34,5,1700000000": "too few fields",
    "user::movie::stars::time": "user is no number",
    "12::film::5": "film is no number",
    "12::34::::1700000000": "no stars",
    "12::34:: 3::1700000000": "stars are no whole number",
    "12::34::4.5::1700000000": "stars are no whole number",
    "12::34::n/a::1700000000": "stars are no whole number",
    "12::34::9::1700000000": "stars out of range",
    "12::34::5::noon": "time is no number",
    "99999999999999999999::34::5": "user is no number",
}


def test_every_line_is_read_or_explained(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), SCHEMAS["rating_lines"])
    rows = sorted(read_rating_lines(lines).collect(), key=lambda r: r.line_no)
    assert [r.reason for r in rows] == list(LINES.values())
    assert [(r.user_id, r.movie_id, r.rating) for r in rows[:4]] == [(12, 34, 5), (12, 34, 5), (None, 34, 5), (12, 34, 5)]
    assert rows[0].rated_at.replace(tzinfo=timezone.utc) == datetime.fromtimestamp(1_700_000_000, timezone.utc)
    assert rows[2].rated_at is None


def test_no_line_is_lost(spark, data_dir, tmp_path):
    for folder in ("sf0.01", "odd"):
        lines = read_table(spark, f"{data_dir}/{folder}", "rating_lines")
        table, quarantine = str(tmp_path / folder / "t"), str(tmp_path / folder / "q")
        load_rating_lines(lines, table, quarantine)
        kept, rest = (spark.read.parquet(p).select("line_no") for p in (table, quarantine))
        assert rest.count() > 50
        assert sorted(kept.union(rest).collect()) == sorted(lines.select("line_no").collect())
