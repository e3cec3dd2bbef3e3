"""Text readers and writers: line cutting, TSV parsing and output bytes."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from weblens.sources import textio
from weblens.sources.logfiles import read_log_text, read_log_tsv

LINES = [
    "u1\t1\thttp://a.example/x",
    "\t\thttp://a.example/x",
    "u2\t2",
    "",
    "u4\t4\t",
    "u5\t5\thttp://a.example/x\textra",
    'u6\t6\t"http://a.example/x"',
    "u7\t7\thttp://[::1/x",
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_reader_cuts_at_first_two_tabs(spark, tmp_path):
    _write(str(tmp_path / "logs"), "a.tsv", LINES)
    rows = {r.line_no: r for r in read_log_text(spark, str(tmp_path / "logs")).collect()}
    assert len(rows) == len(LINES)
    assert rows[1].url == "http://a.example/x"
    assert (rows[2].uid, rows[2].ts, rows[2].url) == ("", "", "http://a.example/x")
    assert (rows[3].uid, rows[3].ts, rows[3].url) == ("u2", "2", None)
    assert (rows[4].uid, rows[4].ts, rows[4].url) == ("", None, None)
    assert rows[5].url == ""
    assert rows[6].url == "http://a.example/x\textra"
    assert rows[7].url == '"http://a.example/x"'
    assert all(r.file.endswith("a.tsv") for r in rows.values())


def test_text_reader_accepts_file_folder_and_glob(spark, tmp_path):
    folder = str(tmp_path / "logs")
    _write(folder, "a.tsv", LINES[:2])
    _write(folder, "b.tsv", LINES[2:4])
    assert read_log_text(spark, os.path.join(folder, "a.tsv")).count() == 2
    assert read_log_text(spark, folder).count() == 4
    assert read_log_text(spark, os.path.join(folder, "b*")).count() == 2


def test_tsv_reader_applies_the_declared_schema(spark, tmp_path):
    _write(str(tmp_path / "logs"), "a.tsv", LINES)
    rows = {r.line_no: r for r in read_log_tsv(spark, str(tmp_path / "logs")).collect()}
    assert 4 not in rows
    assert (rows[2].uid, rows[2].ts, rows[2].url) == (None, None, "http://a.example/x")
    assert rows[3].url is None
    assert rows[5].url is None
    assert rows[6].url == "http://a.example/x"
    assert rows[7].url == "http://a.example/x"
    assert [f.name for f in read_log_tsv(spark, str(tmp_path / "logs")).schema.fields] == [
        "file", "line_no", "uid", "ts", "url"]


def _part_bytes(folder):
    out = b""
    for name in sorted(glob.glob(os.path.join(folder, "part*"))):
        with open(name, "rb") as fh:
            out += fh.read()
    return out


def test_counts_text_and_ranked_tsv_bytes(spark, tmp_path):
    rows = spark.createDataFrame([("", 3), ("/a ", 2), ('/q"x', 1)], "path STRING, count BIGINT")
    textio.write_counts_text(rows, str(tmp_path / "counts"), "path")
    assert _part_bytes(str(tmp_path / "counts")) == b'\t3\n/a \t2\n/q"x\t1\n'
    textio.write_ranked_tsv(rows.orderBy("count", ascending=False), str(tmp_path / "ranked"))
    assert _part_bytes(str(tmp_path / "ranked")) == b'""\t3\n/a\t2\n"/q\\"x"\t1\n'


def test_trimmed_paths_are_not_quoted(spark, tmp_path):
    rows = spark.createDataFrame([("/\t", 3), (" /b\tc ", 2)], "path STRING, count BIGINT")
    textio.write_ranked_tsv(rows.coalesce(1), str(tmp_path / "ranked"))
    assert _part_bytes(str(tmp_path / "ranked")) == b'/\t3\n"/b\tc"\t2\n'


def test_writers_refuse_an_existing_folder(spark, tmp_path):
    rows = spark.createDataFrame([("h", "/p/", 1)], "host STRING, path STRING, count BIGINT")
    writers = [textio.write_pair_table, lambda r, p: textio.write_counts_text(r, p, "path"), textio.write_ranked_tsv]
    for i, write in enumerate(writers):
        write(rows, str(tmp_path / f"out{i}"))
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write(rows, str(tmp_path / f"out{i}"))


def test_pair_table_round_trip_keeps_later_tabs(spark, tmp_path):
    rows = spark.createDataFrame([("h", "/p/"), ("", "/"), ("h2", "/a\tb/")], "host STRING, path STRING")
    textio.write_pair_table(rows, str(tmp_path / "pairs"))
    back = sorted(tuple(r) for r in textio.read_pair_table(spark, str(tmp_path / "pairs")).collect())
    assert back == sorted([("h", "/p/"), ("", "/"), ("h2", "/a\tb/")])


def test_lines_read_back_in_order(spark, tmp_path):
    rows = spark.createDataFrame([(f"/p{i:03d}", i) for i in range(200)], "path STRING, count BIGINT")
    textio.write_counts_text(rows.repartition(7), str(tmp_path / "c"), "path")
    got = textio.read_lines_in_order(spark, str(tmp_path / "c")).collect()
    assert [r.pos for r in got] == list(range(1, 201))
    assert [r.line for r in got] == [f"/p{i:03d}\t{i}" for i in range(200)]


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    # Lines of very different lengths, so that splits hold different numbers of them.
    lines = [f"u{i}\t{i}\t" + "x" * (i * 37 % 900) for i in range(2000)]
    _write(str(tmp_path / "logs"), "a.tsv", lines)
    _write(str(tmp_path / "logs"), "b.tsv", lines[:3])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_log_text(spark, str(tmp_path / "logs"))
        assert rows.rdd.getNumPartitions() > 1
        got = sorted((r.file[-5:], r.line_no, r.uid) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [("a.tsv", i + 1, f"u{i}") for i in range(2000)] + [("b.tsv", i + 1, f"u{i}") for i in range(3)]


#: Made-up texts that writers and readers must not change.
HARD_TEXTS = ["/a\rb/", "/\r", "/c\\d", '/q\\"r"', "/t\tu", "/é   x", "\\", "/\x0b\x0c\x85/"]


def test_text_without_a_line_feed_comes_back_unchanged(spark, tmp_path):
    rows = spark.createDataFrame([(f"h{i}", t, i) for i, t in enumerate(HARD_TEXTS)], "host STRING, path STRING, count BIGINT")
    textio.write_pair_table(rows, str(tmp_path / "pairs"))
    assert {tuple(r) for r in textio.read_pair_table(spark, str(tmp_path / "pairs")).collect()} == {
        (f"h{i}", t) for i, t in enumerate(HARD_TEXTS)}
    textio.write_counts_text(rows, str(tmp_path / "counts"), "path")
    assert {tuple(r) for r in textio.read_counts_text(spark, str(tmp_path / "counts"), "path").collect()} == {
        (t, i) for i, t in enumerate(HARD_TEXTS)}
    in_order = [r.line for r in textio.read_lines_in_order(spark, str(tmp_path / "counts")).orderBy("pos").collect()]
    assert in_order == [f"{t}\t{HARD_TEXTS.index(t)}" for t in sorted(HARD_TEXTS, key=str.encode)]


def test_log_readers_split_at_line_feeds_only(spark, tmp_path):
    _write(str(tmp_path / "logs"), "a.tsv", [f"u\r{i}\t\t{t}" for i, t in enumerate(HARD_TEXTS)])
    for read in (read_log_text, read_log_tsv):
        rows = sorted(read(spark, str(tmp_path / "logs")).collect(), key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == list(range(1, len(HARD_TEXTS) + 1))
        assert [r.uid for r in rows] == [f"u\r{i}" for i in range(len(HARD_TEXTS))]
        wanted = [t.split("\t")[0] for t in HARD_TEXTS] if read is read_log_tsv else HARD_TEXTS
        assert [r.url for r in rows] == wanted


def test_ranked_tsv_changes_only_quotes_and_outer_space(spark, tmp_path):
    rows = spark.createDataFrame([(t, 1) for t in HARD_TEXTS], "path STRING, count BIGINT").coalesce(1)
    textio.write_ranked_tsv(rows, str(tmp_path / "ranked"))
    lines = _part_bytes(str(tmp_path / "ranked")).decode().split("\n")
    assert lines == ["/a\rb/\t1", "/\t1", "/c\\d\t1", '"/q\\\\"r\\""\t1', '"/t\tu"\t1', "/é   x\t1", "\\\t1", "/\x0b\x0c\x85/\t1", ""]


def test_daily_logs_keep_every_line_in_order(spark, tmp_path):
    texts = ["", " ", "a\tb", '"q"', "x\r", "\r"]
    rows = [(day, f"collect/{day}/{hour:02d}/n.tsv", n, texts[(n + hour) % 6]) for day in ("2026-02-01", "2026-02-02", "2026-02-03")
            for hour in range(4) for n in range(1, 30)]
    lines = spark.createDataFrame(rows, "day STRING, file STRING, line_no BIGINT, line STRING").repartition(5)
    out = str(tmp_path / "logs")
    textio.write_daily_logs(lines, out)
    got = sorted(textio.read_daily_logs(spark, out).collect())
    assert [(str(r.day), r.pos, r.line) for r in got] == [
        (day, i + 1, r[3]) for day in ("2026-02-01", "2026-02-02", "2026-02-03") for i, r in enumerate(r for r in rows if r[0] == day)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        textio.write_daily_logs(lines, out)
