"""Previews, JSON texts, path counts, approximate figures and reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docshift.plans import consistency, source_queries, target_queries

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def plain(value):
    """A value as JSON would hold it, instants as UTC without a zone."""
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [plain(v) for v in value]
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(timespec="microseconds")
    return value


def parsed(text: str):
    """JSON text with its ISO-8601 instants in the spelling of :func:`plain`."""

    def instants(value):
        if isinstance(value, dict):
            return {k: instants(v) for k, v in value.items()}
        if isinstance(value, list):
            return [instants(v) for v in value]
        if isinstance(value, str) and len(value) >= 19 and value[4:5] == "-" and value[10:11] == "T":
            moment = dt.datetime.fromisoformat(value)
            return plain(moment.astimezone(dt.timezone.utc) if moment.tzinfo else moment)
        return value

    return instants(json.loads(text))


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True)


def documents(folder: str) -> list[dict]:
    return table(folder, "rate_push_docs")


def test_document_json_holds_every_field_and_value(spark, folder):
    want = Counter(canonical(plain(d)) for d in documents(folder))
    rows = source_queries.document_json(spark, folder).collect()
    assert Counter(canonical(parsed(r.doc_json)) for r in rows) == want
    assert all(parsed(r.doc_json)["_id"]["k"] == r.source_key for r in rows if r.source_key is not None)
    preview = source_queries.preview_documents(spark, folder).collect()
    assert len(preview) == 3 and not Counter(canonical(parsed(r.doc_json)) for r in preview) - want


def test_document_keys_keep_their_field_names(spark, folder):
    want = Counter(canonical(plain(d["_id"])) for d in documents(folder))
    rows = source_queries.document_keys_as_text(spark, folder).collect()
    assert Counter(canonical(parsed(r.id_text)) for r in rows) == want


def held_paths(value, prefix: str = "") -> set[str]:
    found = set()
    if isinstance(value, dict):
        for name, inner in value.items():
            path = f"{prefix}.{name}" if prefix else name
            if inner is not None:
                found |= {path} | held_paths(inner, path)
    elif isinstance(value, list):
        for inner in value:
            found |= held_paths(inner, prefix + "[]")
    return found


def test_path_counts(spark, folder):
    want = Counter(path for d in documents(folder) for path in held_paths(d))
    got = {r.path: r.present_count for r in source_queries.profile_paths(spark, folder).collect()}
    assert {p: n for p, n in got.items() if n} == want
    assert "v.ir[].v.sr.ir[].rc" in got


def test_sampled_rate_codes_are_those_of_qualifying_documents(spark, folder):
    lists = set()
    for d in documents(folder):
        items = (d["v"] or {}).get("ir") or []
        branches = [((i or {}).get("v") or {}).get("sr") for i in items]
        if branches and branches[0] is not None:
            codes = [(c or {}).get("rc") for b in branches if b for c in b["ir"] or []]
            lists.add(canonical([c for some in codes if some is not None for c in (some if isinstance(some, list) else [some])]))
    rows = source_queries.sample_source_rate_codes(spark, folder).collect()
    assert len(rows) == 5 and all(r.rate_codes for r in rows)
    assert {canonical([c for c in r.rate_codes if c is not None]) for r in rows} <= lists


def test_previewed_target_rows_are_rows_of_the_table(spark, folder):
    want = Counter(canonical(plain({k: str(v) for k, v in r.items()})) for r in spark_rows(target_queries.scan_target(spark, folder)))
    got = Counter(canonical(plain({k: str(v) for k, v in r.items()})) for r in spark_rows(target_queries.preview_target_rows(spark, folder)))
    assert got.total() == 3 and not got - want


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def test_approximate_figures_stay_near_the_exact_ones(spark, sf_mid):
    hotels, pushes, rates = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in table(sf_mid, "rate_changes"):
        if r["stay_date"]:
            month = r["stay_date"].replace(day=1)
            hotels[month].add(r["hotel_id"])
            pushes[month].add(r["rate_push_transaction_id"])
        if r["hotel_currency_code"] is not None and r["new_published_rate"] is not None:
            rates[r["hotel_currency_code"]].append(r["new_published_rate"])
    found = {r.month: r for r in target_queries.approx_distinct_per_month(spark, sf_mid).collect()}
    assert found.keys() == hotels.keys()
    for month, r in found.items():
        for near, exact in ((r.approx_hotels, hotels[month]), (r.approx_transactions, pushes[month])):
            assert near == pytest.approx(len(exact - {None}), rel=0.05, abs=1)
    found = {r.hotel_currency_code: r for r in target_queries.approx_rate_quantiles(spark, sf_mid).collect()}
    assert {c: r.rows for c, r in found.items()} == {c: len(v) for c, v in rates.items()}
    for code, values in rates.items():
        for share, near in ((0.5, found[code].median_rate), (0.95, found[code].p95_rate)):
            below, upto = sum(v < near for v in values), sum(v <= near for v in values)
            assert below - 1 <= share * len(values) <= upto + 1


def sections(df) -> dict[str, dict]:
    found = defaultdict(dict)
    for r in df.collect():
        found[r["section"]][r["item"]] = r["value"]
    return found


def test_source_report_repeats_the_single_profiles(spark, folder):
    report = sections(source_queries.investigate_source(spark, folder))
    assert report["row_count"] == {"documents": str(len(documents(folder)))}
    paths = source_queries.profile_paths(spark, folder).collect()
    assert report["schema"] == {f"{r.path} {r.data_type}": str(r.present_count) for r in paths}
    for section, query in (("branch_presence", "branch_presence"), ("stay_dates", "source_stay_date_span")):
        (row,) = getattr(source_queries, query)(spark, folder).collect()
        assert report[section] == {k: str(v) for k, v in row.asDict().items()}
    assert report["currency"] == {r["currency"]: str(r["count"]) for r in source_queries.source_currency_counts(spark, folder).collect()}
    assert sum(int(n) for n in report["ir_length"].values()) == len(documents(folder))


def test_target_report_repeats_the_single_profiles(spark, folder):
    report = sections(target_queries.investigate_target(spark, folder))
    assert report["row_count"] == {"rows": str(len(table(folder, "rate_changes")))}
    for section, query in (("stay_dates", "target_date_span"), ("rate_codes", "rate_code_coverage")):
        (row,) = getattr(target_queries, query)(spark, folder).collect()
        assert report[section] == {k: str(v) for k, v in row.asDict().items()}
    (rates,) = target_queries.rate_summary(spark, folder).collect()
    assert float(report["rates"]["avg_rate"].replace(",", "")) == pytest.approx(rates.avg_rate, abs=0.006)
    assert int(report["rates"]["positive_rates"]) == rates.positive_rates
    nulls = target_queries.null_profile(spark, folder).collect()
    assert report["null_rate"] == {r.field: f"{r.null_count} ({r.null_percentage:.1f}%)" for r in nulls}
    assert len(report["columns"]) == target_queries.profile_columns(spark, folder).count()


def test_reports_scan_each_table_few_times(spark, sf_small):
    for query in (source_queries.investigate_source, target_queries.investigate_target):
        plan = query(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") <= 5
    rates = consistency.reconcile_rates(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert rates.count("Relation [") == 2


def test_consistency_report_counts_what_the_single_checks_find(spark, folder):
    checks = consistency.check_consistency(spark, folder)
    found = checks.collect()
    section, item, detail = checks.columns[:3]
    rows = {(r[section], r[item]): r[detail] for r in found}
    assert rows["rates", "unmatched"] == str(consistency.reconcile_rates(spark, folder).count())
    assert rows["hotel_ids", "differing"] == str(consistency.reconcile_hotel_ids(spark, folder).count())
    sides = consistency.reconcile_transaction_ids(spark, folder).groupBy("side").agg(F.count("*").alias("n")).collect()
    assert all(rows["transaction_ids", r.side] == str(r.n) for r in sides)


def test_inferred_schema_counts_the_lines_it_cannot_read(spark, folder):
    def is_object(text) -> bool:
        try:
            return isinstance(json.loads(text or ""), dict)
        except ValueError:
            return False

    lines = table(folder, "rate_push_json")
    got = {r.path: r.present_count for r in source_queries.scan_inferred_json(spark, folder).collect()}
    assert got["(no document)"] == sum(not is_object(r["body"]) for r in lines)
    assert got["_id"] == sum(is_object(r["body"]) and json.loads(r["body"]).get("_id") is not None for r in lines)
