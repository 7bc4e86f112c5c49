"""Golden tests on small hand-built tables, including malformed and edge-case rows.

Each test writes the few rows it needs as Parquet tables in a fresh folder and runs the job's
``(spark, tables_dir)`` entry point on it, exactly as on real tables.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from cellar.plans import cell_lookups, cell_reads, cell_tables, cell_writes, counters, lineage, payments, scores, sites, words


def tables(spark, **frames) -> str:
    """Write each (rows, schema) pair as ``<name>.parquet`` in a new folder; return the folder."""
    d = tempfile.mkdtemp(prefix="cellar-fixture-")
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


TEXT = "line_id bigint, file_name string, value string"
SCORE = "line_id bigint, value string"
PAY = "line_id bigint, file_name string, line string, arrived_at timestamp_ntz"
CELLS = "row_key string, family string, qualifier string, value string, counter bigint"


def text_table(spark, lines, files=None):
    files = files or ["f0"] * len(lines)
    return tables(spark, text_lines=([(i, f, v) for i, (f, v) in enumerate(zip(files, lines))], TEXT))


# ------------------------------------------------------------------ words

def test_word_count_keeps_case_punctuation_and_odd_spaces(spark):
    d = text_table(spark, ["to be  or\tnot to be", "", "To be,", "a\u000bb c d\r\n\fe"])
    got = dict(rows(words.word_count(spark, d), "word", "count"))
    assert got == {"To": 1, "be": 2, "be,": 1, "not": 1, "or": 1, "to": 2, "a\u000bb": 1, "c d": 1, "e": 1}


def test_top_words_ties_by_token(spark):
    d = text_table(spark, ["b a c", "a b", "z"])
    got = rows(words.top_words(spark, d, k=2), "rank", "word", "count")
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_heavy_hitters_against_exact_counts(spark):
    # made-up token stream: two heavy tokens and a long tail of distinct ones
    lines = ["hot " * 30 + "warm " * 5 + " ".join(f"t{i}_{j}" for j in range(40)) for i in range(200)]
    d = text_table(spark, lines)
    found = dict(rows(words.heavy_hitter_words_approx(spark, d, support=0.01), "word", "share_est"))
    total = sum(len(x.split()) for x in lines)
    exact = Counter(w for x in lines for w in x.split())
    assert set(found) == {w for w, c in exact.items() if c >= 0.01 * total}
    for w, share in found.items():
        assert share == pytest.approx(exact[w] / total, rel=0.1)


def test_run_word_count_writes_tab_pairs_and_refuses_existing_folder(spark, scratch):
    d = text_table(spark, ["x y x"])
    out = os.path.join(scratch, "wc")
    words.run_word_count(spark.read.parquet(os.path.join(d, "text_lines.parquet")), out)
    lines = sorted(spark.read.text(out).collect(), key=lambda r: r.value)
    assert [r.value for r in lines] == ["x\t2", "y\t1"]
    with pytest.raises(Exception):
        words.run_word_count(spark.read.parquet(os.path.join(d, "text_lines.parquet")), out)


# ------------------------------------------------------------------ scores

# Made-up score lines for the test, including malformed ones.
SCORE_LINES = ["ann 80", "bob  70.5", "ann 91 extra", "cy 1e2", "bob 80", "dee -3", "", "ann", "ann x", "ann\t80", "eve 7O", "fay NaN", "fay 1"]


def score_table(spark):
    return tables(spark, score_lines=([(i, v) for i, v in enumerate(SCORE_LINES)], SCORE))


def test_mean_and_malformed_scores(spark):
    got = dict(rows(scores.mean_score_by_name(spark, score_table(spark)), "name", "mean"))
    assert got["ann"] == 85.5 and got["bob"] == 75.25 and got["cy"] == 100.0 and got["dee"] == -3.0
    assert got["fay"] != got["fay"]  # NaN
    assert "eve" not in got and len(got) == 5


def test_score_sort_global_order_nan_last(spark):
    got = [(r.position, r.name, r.score) for r in scores.score_sort(spark, score_table(spark)).orderBy("position").collect()]
    assert [(p, n) for p, n, _ in got] == [(1, "dee"), (2, "fay"), (3, "bob"), (4, "ann"), (5, "bob"), (6, "ann"), (7, "cy"), (8, "fay")]
    assert got[-1][2] != got[-1][2]


def test_top_scores_and_quantiles(spark):
    d = score_table(spark)
    top = rows(scores.top_scores_per_name(spark, d), "name", "rank", "score", "line_id")
    assert ("ann", 1, 91.0, 2) in top and ("fay", 1, 1.0, 12) in top and not any(r[0] == "fay" and r[1] == 2 for r in top)
    q = {r.name: (r.n, r.p50, r.p90) for r in scores.score_quantiles_approx(spark, d).collect()}
    assert q["ann"][0] == 2 and q["ann"][1] in (80.0, 91.0)


def test_score_stats(spark):
    st = {r.name: r for r in scores.score_stats_by_name(spark, score_table(spark)).collect()}
    assert st["fay"].n == 2 and st["fay"].nan_count == 1 and st["fay"].mean == 1.0 and st["fay"].stddev is None
    assert st["ann"].min == 80.0 and st["ann"].max == 91.0


# ------------------------------------------------------------------ payments

# Made-up payment lines for the test, including a header, shifted fields and malformed lines.
PAY_LINES = [
    "u1,2,2016-07-01 09:00:00",
    "u1,2,2016-07-01 18:00:00",
    "u2,10,2016-07-01 10:00:00",
    "u3,,2,2016-07-02 08:00:00",
    "u1,2",
    "u1,2,2016",
    "user_id,shop_id,time_stamp",
    "u1,2,2016-07-01 09:00:00",
    " u4,2,2016/07/01 09:00\r",
]


def pay_table(spark):
    return tables(spark, pay_log=([(i, "f", v, None) for i, v in enumerate(PAY_LINES)], PAY))


def test_shop_daily_payments_shifts_empty_fields_and_counts_headers(spark):
    got = rows(payments.shop_daily_payments(spark, pay_table(spark)), "shop_id", "day", "pay_count")
    assert got == [("10", "2016-07-01", 1), ("2", "2016-07-01", 3), ("2", "2016-07-02", 1), ("2", "2016/07/01", 1), ("shop_id", "time_stamp", 1)]


def test_daily_payment_text_output_and_quarantine(spark, scratch):
    src = spark.read.parquet(os.path.join(pay_table(spark), "pay_log.parquet"))
    payments.run_shop_daily_payments(src, os.path.join(scratch, "out"), os.path.join(scratch, "bad"))
    text = sorted(r.value for r in spark.read.text(os.path.join(scratch, "out")).collect())
    assert "10 2016-07-01\t1" in text and "2 2016-07-01\t3" in text
    assert sorted(r.line_id for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()) == [4, 5]


def test_distinct_users_and_sessions(spark):
    d = pay_table(spark)
    du = {(r.shop_id, r.day): (r.users, r.pay_count) for r in payments.shop_daily_distinct_users(spark, d).collect()}
    assert du[("2", "2016-07-01")] == (1, 3)
    sess = rows(payments.payment_sessions(spark, d), "user_id", "payments", "shops")
    assert ("u1", 2, 1) in sess and ("u1", 1, 1) in sess


def test_sessions_gap_of_exactly_thirty_minutes_stays_in(spark):
    lines = ["u,1,2016-07-01 09:00:00", "u,2,2016-07-01 09:30:00", "u,1,2016-07-01 10:00:01"]
    d = tables(spark, pay_log=([(i, "f", v, None) for i, v in enumerate(lines)], PAY))
    got = rows(payments.payment_sessions(spark, d), "user_id", "payments", "shops")
    assert got == [("u", 1, 1), ("u", 2, 2)]


# ------------------------------------------------------------------ edges

# Made-up family-tree lines for the test.
EDGE_LINES = ["child parent", "a b", "a c", "b d", "c d", "b e", "x x", "lonely", "p+q a"]


def edge_table(spark, lines=EDGE_LINES):
    return tables(spark, edge_lines=([(i, "tree", v) for i, v in enumerate(lines)], TEXT))


def test_grandparent_pairs_keep_duplicate_paths(spark):
    got = rows(lineage.grandparent_pairs(spark, edge_table(spark)), "grandchild", "grandparent")
    assert got == [("a", "d"), ("a", "d"), ("a", "e"), ("p+q", "b"), ("p+q", "c"), ("x", "x")]


def test_wide_fan_out_has_no_cap(spark):
    lines = [f"k{i} hub" for i in range(25)] + ["hub top"]
    got = rows(lineage.grandparent_pairs(spark, edge_table(spark, lines)), "grandchild", "grandparent")
    assert got == sorted((f"k{i}", "top") for i in range(25))


def _closure_brute(edges):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for start in parents:
        depth, frontier, seen = 1, set(parents[start]), {}
        while frontier:
            nxt = set()
            for a in frontier:
                if a not in seen:
                    seen[a] = depth
                    nxt |= parents.get(a, set())
            frontier = {a for a in nxt if a not in seen}
            depth += 1
        for a, dd in seen.items():
            out[(start, a)] = dd
    return out


def test_ancestor_closure_and_cycles_against_brute_force(spark):
    lines = ["a b", "b c", "c a", "c d", "d e", "x x", "m n", "n m", "q a"]
    d = edge_table(spark, lines)
    got = {(r.descendant, r.ancestor): r.depth for r in lineage.ancestor_closure(spark, d).collect()}
    assert got == _closure_brute([tuple(x.split()) for x in lines])
    cyc = dict(rows(lineage.ancestry_cycles(spark, d), "name", "cycle_length"))
    assert cyc == {"a": 3, "b": 3, "c": 3, "x": 1, "m": 2, "n": 2}


def test_run_grandparent_pairs_header_per_file(spark, scratch):
    src = spark.read.parquet(os.path.join(edge_table(spark), "edge_lines.parquet"))
    lineage.run_grandparent_pairs(src, os.path.join(scratch, "gp"))
    parts = sorted(f for f in os.listdir(os.path.join(scratch, "gp")) if f.startswith("part-"))
    for p in parts:
        with open(os.path.join(scratch, "gp", p), encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "grandchild\tgrandparent"


# ------------------------------------------------------------------ sites

# Made-up factory and address lines for the test.
SITE_LINES = [
    "factoryname addressID", "Red Star Works 1", "Delta Mill 2", "North Forge 1", "Lone Plant 7",
    "addressID addressname", "1 Northport", "2 East Bay", "3 Westfield",
    "Acme 91", "Plant 2 North 3", "3M Plant 2", "12 Town", "", "nameonly",
]


def test_factory_address_join_and_routing(spark):
    d = tables(spark, site_lines=([(i, "s", v) for i, v in enumerate(SITE_LINES)], TEXT))
    got = rows(sites.factory_address_join(spark, d), "factory_name", "address_name")
    assert got == [
        ("3M Plant", "East Bay"), ("Delta Mill", "East Bay"), ("North Forge", "Northport"),
        ("Plant 2 North", "Westfield"), ("Red Star Works", "Northport"),
    ]
    routed = {r.line_id: (r.kind, r.id, r.name) for r in sites.split_site_lines(spark, d).collect()}
    assert routed[9] == ("factory", "91", "Acme") and routed[10] == ("factory", "3", "Plant 2 North")
    assert routed[12] == ("address", "12", "Town") and 13 not in routed and 0 not in routed


# ------------------------------------------------------------------ cells

# Roster cells made up for these tests: counters, absent columns, and values that differ in case or a
# trailing space. Two row keys equal the keys that the scans compare with, to test both bounds.
ROSTER = [
    ("201300040007", "info", "add", "12 Mill Lane", None),
    ("201300040007", "info", "room", "East", None),
    ("201400310911", "info", "logins", None, 4),
    ("201400310911", "info", "room", "east", None),
    ("201400775120", "info", "room", "east ", None),
    ("2014212911", "info", "status", "window", None),
    ("2014212912", "age", "years", "31", None),
    ("2014212912", "info", "room", "north", None),
    ("201591100042", "info", "phone", "555-0142", None),
]
LANE, UPPER, LOGINS, EAST, SPACED, STATUS, YEARS, NORTH, PHONE = ROSTER


def cell_table(spark, extra=None):
    return tables(spark, cells=(ROSTER, CELLS), **(extra or {}))


@pytest.mark.parametrize(
    "job,expected",
    [
        (cell_reads.scan_columns_query, [LANE, UPPER, EAST, SPACED, NORTH]),
        (cell_reads.row_key_regex, [LOGINS, EAST, STATUS, PHONE]),
        (cell_reads.row_key_compare, [YEARS, NORTH, PHONE]),
        (cell_reads.row_key_substring, [LOGINS, EAST, STATUS, PHONE]),
        (cell_reads.family_compare, []),
        (cell_reads.qualifier_compare, [STATUS, YEARS]),
        (cell_reads.value_compare, [STATUS]),
        (cell_reads.column_value_filter_query, [LOGINS, EAST, STATUS, PHONE]),
        (cell_reads.column_value_filter_if_missing, [LOGINS, EAST]),
        (cell_reads.row_key_prefix, ROSTER[2:8]),
        (cell_reads.inclusive_stop, ROSTER[:8]),
        (cell_reads.skip_rows_query, [LANE, UPPER, SPACED, STATUS, PHONE]),
        (cell_reads.while_match_query, [LANE, UPPER]),
        (cell_reads.filter_list_and, [EAST, SPACED, NORTH]),
        (cell_reads.filter_list_or, [LOGINS, EAST, STATUS, YEARS, PHONE]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_cell_filters(spark, job, expected):
    got = rows(job(spark, cell_table(spark)), "row_key", "family", "qualifier", "value", "counter")
    assert got == sorted(expected, key=str)


def test_page_rows_exact_limit(spark):
    got = rows(cell_reads.page_rows(spark.createDataFrame(ROSTER, CELLS), 2), "row_key", "qualifier")
    assert got == [("201300040007", "add"), ("201300040007", "room"), ("201400310911", "logins"), ("201400310911", "room")]


def test_conditional_puts_see_earlier_writes(spark):
    row = SPACED[0]
    cas = [
        (1, row, "info", "room", "east ", "info", "room", "west wing"),
        (2, row, "info", "room", "east ", "info", "room", "attic"),
        (3, row, "info", "room", "west wing", "info", "status", "moved"),
        (4, row, "info", "note", None, "info", "note", "first"),
        (5, row, "info", "note", None, "info", "note", "second"),
        (6, row, "info", "note", "first", "age", "years", "44"),
    ]
    schema = "seq bigint, row_key string, check_family string, check_qualifier string, expected string, family string, qualifier string, value string"
    d = cell_table(spark, {"cas_requests": (cas, schema)})
    eq = dict(rows(cell_writes.put_if_equals(spark, d), "seq", "applied"))
    absent = dict(rows(cell_writes.put_if_absent(spark, d), "seq", "applied"))
    assert eq == {1: True, 2: False, 3: True, 6: True} and absent == {4: True, 5: False}
    state = rows(cell_writes.conditional_put_state(spark, d).where(f"row_key = '{row}'"), "family", "qualifier", "value")
    assert state == [("age", "years", "44"), ("info", "note", "first"), ("info", "room", "west wing"), ("info", "status", "moved")]


def test_puts_last_seq_wins_and_rejects(spark):
    puts = [
        (2, "201300040007", "info", "room", "y"),
        (1, "201300040007", "info", "room", "x"),
        (1, "201300040007", "info", "room", "x"),
        (3, "201300040007", "Info", "room", "z"),
        (4, "201300049999", "age", "years", None),
    ]
    specs = ([("roster", ["info", "age"])], "table_name string, families array<string>")
    d = cell_table(spark, {"put_requests": (puts, "seq bigint, row_key string, family string, qualifier string, value string"), "table_specs": specs})
    new = rows(cell_writes.upsert_cells(spark, d), "row_key", "family", "qualifier", "value")
    assert ("201300040007", "info", "room", "y") in new and len(new) == 9
    assert rows(cell_writes.put_request_rejects(spark, d), "seq", "reason") == [(3, "undeclared_family"), (4, "null_value")]


def test_counters_in_call_order(spark):
    reqs = [
        (1, "20170101", "daily", "hit", 1),
        (2, "20170101", "daily", "click", 1),
        (3, "20170101", "daily", "hit", 1),
        (4, "20170101", "weekly", "hit", 10),
        (5, "20170101", "daily", "hit", 0),
        (6, "20170101", "daily", "hit", -5),
        (6, "20170101", "daily", "hit", -5),
        (7, "20170102", "daily", "pay", 0),
    ]
    d = tables(spark, counter_requests=(reqs, "seq bigint, row_key string, family string, qualifier string, amount bigint"))
    totals = dict(rows(counters.increment_counter(spark, d), "seq", "total"))
    assert totals == {1: 1, 2: 1, 3: 2, 4: 10, 5: 2, 6: -3, 7: 0}
    assert rows(counters.read_counters(spark, d), "seq", "total") == [(5, 2), (7, 0)]
    state = rows(counters.counter_state(spark, d), "row_key", "family", "qualifier", "counter")
    assert state == [("20170101", "daily", "click", 1), ("20170101", "daily", "hit", -3), ("20170101", "weekly", "hit", 10)]


def test_counter_overflow_fails(spark):
    big = 2**63 - 1
    reqs = [(1, "r", "daily", "hit", big), (2, "r", "daily", "hit", 1)]
    d = tables(spark, counter_requests=(reqs, "seq bigint, row_key string, family string, qualifier string, amount bigint"))
    with pytest.raises(Exception):
        counters.counter_state(spark, d).collect()


def test_running_sum_buckets_give_the_same_totals(spark):
    from cellar.operators.running import running_sum

    df = spark.createDataFrame([(i, "k" if i % 3 else "j", i % 7 - 3) for i in range(200)], "seq bigint, key string, amount bigint")
    got = {r.seq: r.total for r in running_sum(df, ["key"], "seq", "amount", "total", bucket_width=16).collect()}
    acc, want = {}, {}
    for i in range(200):
        k = "k" if i % 3 else "j"
        acc[k] = acc.get(k, 0) + (i % 7 - 3)
        want[i] = acc[k]
    assert got == want


def test_export_lines_in_key_order(spark, scratch):
    d = cell_table(spark)
    got = [(r.line_no, r.line) for r in cell_lookups.export_cells(spark, d).orderBy("line_no").collect()]
    assert got[0] == (1, "201300040007 info add 12 Mill Lane") and got[-1] == (9, "201591100042 info phone 555-0142")
    assert [n for n, _ in got] == list(range(1, 10))


def test_catalog_create_is_idempotent_and_drop_fails_twice(spark):
    from cellar.session import work_path
    from cellar.sources.cell_catalog import CellCatalog, NoSuchTableError

    specs = spark.createDataFrame(
        [("roster", ["info", "age"]), ("roster", ["age", "info"]), ("audit", ["info", "info", "meta"]), ("Roster ", ["info"]), ("bad", ["a"]), ("bad", ["b"])],
        "table_name string, families array<string>",
    )
    store = CellCatalog.fresh(spark)
    conflicts = [r.table_name for r in store.create_tables(specs).collect()]
    store.create_tables(specs)
    assert conflicts == ["bad"]
    assert rows(store.tables(), "table_name") == [("Roster ",), ("audit",), ("roster",)]
    assert store.families("roster") == ["age", "info"]
    store.drop_table("audit")
    with pytest.raises(NoSuchTableError):
        store.drop_table("audit")


def test_snapshot_validation_quarantines(spark):
    snap = spark.createDataFrame(
        ROSTER + [("r1", "addr", "x", "v", None), ("r2", "info", "logins", "v", 3), ("r3", "info", "a", "1", None), ("r3", "info", "a", "1", None)],
        CELLS,
    )
    valid, invalid = cell_tables.validate_snapshot(snap, ["info", "age"])
    assert valid.count() == 9
    assert sorted(r.reason for r in invalid.collect()) == ["duplicate_key", "duplicate_key", "undeclared_family", "value_and_counter"]
