"""Jobs without reference SQL, checked against brute force, exact counts or
an exact round trip."""

import os
import shutil
import tempfile
from collections import Counter

import pandas as pd
import pytest
from ledgerwise.plans import assets as A
from ledgerwise.plans import statements as ST
from ledgerwise.streaming import journal as J
from tests.conftest import data_dir
from tests.oracle import duck_rows
from ledgerwise.plans import reference_sql as RS


def py_headers(cells: pd.DataFrame):
    """Contract-level header detection in plain Python, per sheet."""
    out = {}
    for (path, sheet), g in cells.groupby(["path", "sheet"]):
        rows = {int(r.row_no): r for r in g.itertuples()}
        merges = [tuple(m.values()) for m in (rows[0].merges if 0 in rows and rows[0].merges is not None else [])]
        h1 = [c if c is not None else "" for c in (rows[1].cells if 1 in rows else [])]
        h2 = [c if c is not None else "" for c in rows[2].cells] if 2 in rows else None
        row1 = [m for m in merges if m[0] == 1]
        n2 = len(h2) if h2 is not None else 0
        if h2 is not None and any(m[1] <= 1 and m[3] >= n2 for m in row1):
            layout, names = "banner", list(h2)
        elif row1:
            layout = "two_level"
            n = max(len(h1), n2)
            names = []
            for i in range(1, n + 1):
                cover = [m for m in row1 if m[1] <= i <= m[3]]
                label = h1[cover[0][1] - 1] if cover and cover[0][1] - 1 < len(h1) else (h1[i - 1] if i - 1 < len(h1) else "")
                sub = h2[i - 1] if h2 is not None and i - 1 < len(h2) else ""
                names.append(f"{label}-{sub}".strip("-"))
        elif not merges and any(c == "" for c in h1) and any(c != "" for c in h1) and h2 is not None:
            layout = "fill_forward"
            n = max(len(h1), n2)
            names, last = [], ""
            for i in range(1, n + 1):
                c = h1[i - 1] if i - 1 < len(h1) else ""
                last = c if c != "" else last
                sub = h2[i - 1] if i - 1 < len(h2) else ""
                names.append(f"{last}-{sub}".strip("-"))
        else:
            layout, names = "single", list(h1)
        out[(path, sheet)] = (layout, names)
    return out


def test_ordered_statement_ranks_are_consecutive(spark, small):
    rows = ST.ordered_statement(spark, small).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.unit, r.org) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    out = {}
    for members in comps.values():
        gid = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counterparty_groups_match_union_find(spark, folder):
    path = data_dir(folder)
    _, kept = duck_rows(path, RS.STATEMENT_DETAIL_LINES)
    cols, _ = duck_rows(path, RS.STATEMENT_DETAIL_LINES + " LIMIT 0")
    ui, ci = cols.index("unit"), cols.index("counterparty")
    edges = [(r[ui], r[ci]) for r in kept if r[ui] is not None and r[ci] is not None]
    want = union_find_groups(edges)
    got = {r.party: (r.group_id, r.group_size) for r in ST.counterparty_groups(spark, path).collect()}
    assert got == want


def test_approx_distinct_within_error(spark, small):
    exact = {}
    for side, key_sql in (("left", "orig_asset_code"), ("right", "company_code || asset_no")):
        table = "platform_assets" if side == "left" else "erp_assets"
        _, rows = duck_rows(small, f"SELECT substr({key_sql}, 1, 4), count(DISTINCT {key_sql}) FROM {table} "
                                   f"WHERE {key_sql} <> '' GROUP BY 1")
        exact.update({(side, c): n for c, n in rows})
    got = {(r.side, r.company): r.approx_keys for r in A.approx_distinct_assets_by_company(spark, small).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.06 * n)


def test_approx_quantiles_within_rank_error(spark, small):
    _, rows = duck_rows(small, "WITH p AS (" + RS.MATCHED_PAIRS.replace(
        "SELECT l.k AS match_key", "SELECT l.end_cost AS a, r.acquisition_value AS b, l.k AS match_key") + ") "
        f"SELECT abs({RS.num('a')} - {RS.num('b')}) FROM p WHERE {RS.num('a')} IS NOT NULL AND {RS.num('b')} IS NOT NULL")
    gaps = sorted(float(r[0]) for r in rows)
    n = len(gaps)
    got = A.approx_cost_gap_quantiles(spark, small).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        # The smallest gap whose cumulative count reaches q·n, from the sorted list.
        exact = next(g for i, g in enumerate(gaps) if i + 1 >= r.q * n)
        assert abs(float(r.value) - exact) < 0.005
    for r in got:
        v = float(r.value)
        lo = sum(1 for g in gaps if g < v - 0.005)
        hi = sum(1 for g in gaps if g <= v + 0.005)
        target = r.q * n
        assert lo - max(1, 0.001 * n) <= target <= hi + max(1, 0.001 * n)


def test_top_counterparties_are_exact(spark, small):
    _, rows = duck_rows(small, f"WITH {RS._KEPT} SELECT counterparty, count(*) FROM kept WHERE counterparty IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    got = {r.org: r.approx_lines for r in ST.approx_top_counterparties(spark, small).collect()}
    assert len(got) == min(20, len(exact))
    for org, n in got.items():
        assert exact[org] == n
    kth = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(org in got for org, n in exact.items() if n > kth)


def test_category_suggestions_are_accurate_on_mapped_names(spark, small):
    # Held-out check: for names the map does know, the learned prefix should
    # mostly equal the first two characters of the mapped code.
    learned = A.learned_prefixes(A.category_crosswalk(spark, small)).filter("mapped_code is not null").collect()
    assert learned
    hits = sum(1 for r in learned if r.suggested_prefix == r.mapped_code[:2])
    assert hits / len(learned) >= 0.8


def split_journal(spark, folder, parts):
    """Copy the journal into ``parts`` files in arrival order (a landing folder)."""
    land = tempfile.mkdtemp(prefix="lw-land-")
    j = pd.read_parquet(os.path.join(folder, "journal_lines.parquet"))
    size = (len(j) + parts - 1) // parts
    for i in range(parts):
        j.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(land, f"journal_lines_{i:03d}.parquet"), index=False)
    return land


def test_statement_stream_survives_restart(spark, small):
    land_all = split_journal(spark, small, 4)
    land = tempfile.mkdtemp(prefix="lw-land2-")
    files = sorted(os.listdir(land_all))
    schema = spark.read.parquet(os.path.join(small, "journal_lines.parquet")).schema
    vouchers = spark.read.parquet(os.path.join(small, "voucher_refs.parquet"))
    base = tempfile.mkdtemp(prefix="lw-stream-")
    for f in files[:2]:
        shutil.copy(os.path.join(land_all, f), land)
    q = J.start_statement_stream(J.journal_stream(spark, land, schema, files_per_batch=1), vouchers, f"{base}/out", f"{base}/ckpt")
    q.awaitTermination()
    for f in files[2:]:
        shutil.copy(os.path.join(land_all, f), land)
    q = J.start_statement_stream(J.journal_stream(spark, land, schema, files_per_batch=1), vouchers, f"{base}/out", f"{base}/ckpt")
    q.awaitTermination()
    got = Counter(map(tuple, J.latest_statement(spark, f"{base}/out").select(
        "unit", "org", "debit", "credit", "mirror_unit", "mirror_org", "mirror_debit", "mirror_credit").collect()))
    want = Counter(map(tuple, ST.counterparty_statement(spark, small).collect()))
    assert got == want


def test_dedup_stream_keeps_one_copy_per_line(spark, small):
    land = split_journal(spark, small, 3)
    schema = spark.read.parquet(os.path.join(small, "journal_lines.parquet")).schema
    base = tempfile.mkdtemp(prefix="lw-dedup-")
    for _ in range(2):  # a second run after a stop must add nothing
        q = J.start_dedup_stream(J.journal_stream(spark, land, schema, files_per_batch=1), f"{base}/lines", f"{base}/ckpt")
        q.awaitTermination()
    out = J.unique_lines(spark, f"{base}/lines", schema)
    ids = [r.line_id for r in out.select("line_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.line_id for r in spark.read.parquet(os.path.join(small, "journal_lines.parquet")).select("line_id").collect()}


def test_dedup_stream_writes_few_files_a_day(spark, tmp_path, monkeypatch):
    lines = spark.range(0, 4000, 1, 16).selectExpr("id % 3000 as line_id", "timestamp_seconds(86400 * (id % 3000 % 4)) as loaded_at")
    lines.write.parquet(str(tmp_path / "land"))
    for most, files in ((1_000_000, 4), (600, 8)):
        monkeypatch.setattr(J, "DAY_LINES", most)
        out = tmp_path / f"lines-{most}"
        J.start_dedup_stream(J.journal_stream(spark, str(tmp_path / "land"), lines.schema), str(out), str(tmp_path / f"state-{most}")).awaitTermination()
        assert sorted(r.line_id for r in J.unique_lines(spark, str(out), lines.schema).collect()) == list(range(3000))
        assert 4 <= len(list(out.rglob("*.parquet"))) <= files


def test_journal_stream_statement_job_equals_batch(spark, small):
    got = Counter(map(tuple, ST.counterparty_statement(spark, small).collect()))
    from ledgerwise.plans import streams

    streamed = streams.journal_stream_statement(spark, small).select(
        "unit", "org", "debit", "credit", "mirror_unit", "mirror_org", "mirror_debit", "mirror_credit")
    assert Counter(map(tuple, streamed.collect())) == got


def test_ledger_column_check_and_rename_are_empty(spark, small):
    assert A.ledger_column_check(spark, small).count() == 0
    assert A.positional_rename(spark, small).count() == 0
