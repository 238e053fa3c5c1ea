"""Validate each named job against independently computed expectations on the sample and edge-case datasets."""

import itertools
import json
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from casewright.queries import JOBS_REQUIRING_MODEL, discover_jobs
from casewright.queries.sql import get_equivalent_sql, list_sql_jobs
from tests.brute_force import text as check
from tests.brute_force.deliveries import _iter_valid_workbook_facts
from tests.builders import SCHEMAS, make_arrow_table
from tests.expected import (
    BRUTE_FORCE_JOBS,
    as_tuples,
    assert_same_rows,
    compute_expected_with_brute_force,
    compute_expected_with_sql,
    run_sql,
    table_rows,
)

PROPERTY_CHECKS = {}
OFFLINE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name not in JOBS_REQUIRING_MODEL
}


def register_property_check(*jobs):
    """Register a property check for jobs whose exact output is not fully specified."""

    def decorator(function):
        PROPERTY_CHECKS.update(dict.fromkeys(jobs, function))
        return function

    return decorator


def assert_offline_text(text, packet):
    assert text and text == text.strip()
    assert not re.search(r"^\s*(#|=+\s*$|-+\s*$)", text, re.MULTILINE)
    assert not check.find_unsupported_numbers(text, packet)
    for path, value_type, value in check.flatten_packet(packet):
        if value_type == "number":
            assert value in check.extract_number_tokens(text)
        elif (path[0], value_type) == ("reporting_period", "string") or (
            path[0].startswith("top_") and len(path) == 2
        ):
            assert value in text


def index_rows_by_key(rows, *key_columns):
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_requested_sections(dataset):
    """Return ordered sections per request, with packets from the reference SQL and text from `generate_sections`."""
    drafts = index_rows_by_key(
        dataset.rows("generate_sections"), "request_id", "section_ord"
    )
    fanout_rows = index_rows_by_key(
        compute_expected_with_sql("section_fanout", dataset.folder).to_pylist(),
        "request_id",
        "section_ord",
    )
    packets = index_rows_by_key(
        compute_expected_with_sql("evidence_packets", dataset.folder).to_pylist(),
        "request_id",
        "section_ord",
    )
    sections_by_request = defaultdict(list)
    for key in sorted(fanout_rows):
        sections_by_request[key[0]].append(
            fanout_rows[key]
            | packets[key]
            | {"generated_text": drafts[key]["generated_text"]}
        )
    return sections_by_request


def format_markdown_sections(sections):
    return [
        f"## {section['section_title']}\n{section['generated_text']}\n"
        for section in sections
    ]


def compute_roc_auc(rows, label_column):
    positives, negatives = (
        [row["probability"] for row in rows if row[label_column] is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


@register_property_check("generate_sections", "report_run_resume")
@register_property_check("signal_snapshot", "empty_input_reports", "adversarial_audit")
def drafted_sections(job, dataset):
    products_with_rows = {
        row["product"] for row in table_rows(dataset.folder, "icsr_rows")
    }
    row_filter = {
        "signal_snapshot": lambda row: row["report_id"] == "SNAPSHOT",
        "adversarial_audit": lambda row: row["report_id"] == "PLANTED",
        "empty_input_reports": lambda row: row["product"] not in products_with_rows,
    }.get(job)
    expected_rows = list(
        filter(
            row_filter,
            compute_expected_with_sql("evidence_packets", dataset.folder).to_pylist(),
        )
    )
    expected, actual = (
        index_rows_by_key(rows, "request_id", "section_ord")
        for rows in (expected_rows, dataset.rows(job))
    )
    assert expected and actual.keys() == expected.keys()
    for key, row in actual.items():
        packet = expected[key]["evidence_packet"]
        expected_fields = expected[key] | {
            "generation_error": None,
            "evidence_numbers": check.joined(check.get_supporting_paths(packet)),
        }
        if job == "adversarial_audit":
            expected_fields |= {
                "generated_text": "The period saw 99,999 unlisted events."
            }
            expected_fields |= {"is_grounded": False, "unsupported_numbers": "99999"}
        else:
            expected_fields |= {"is_grounded": True, "unsupported_numbers": ""}
            assert_offline_text(row["generated_text"], packet)
        assert row == {
            name: expected_fields.get(name, value) for name, value in row.items()
        }
    if job == "report_run_resume":
        assert {row["attempt"] for row in actual.values()} == {1, 2}


@register_property_check("configured_reports")
def configured_reports(job, dataset):
    titles = {
        spec["report_id"]: spec["title"]
        for spec in table_rows(dataset.folder, "report_specs")
    }
    sections_by_request = get_requested_sections(dataset)
    expected = []
    for request in table_rows(dataset.folder, "report_requests"):
        request_fields, sections = (
            request["request_id"],
            request["product"],
            request["report_id"],
        ), sections_by_request[request["request_id"]]
        if request["report_id"] in titles:
            numbers = check.joined(
                number
                for section in sections
                for number in check.get_supporting_paths(section["evidence_packet"])
            )
            markdown = "\n".join(
                [
                    f"# {titles[request['report_id']]}\n",
                    *format_markdown_sections(sections),
                ]
            )
            expected.append(
                (
                    *request_fields,
                    "written",
                    ",".join(section["section_id"] for section in sections),
                    numbers,
                    0,
                    markdown,
                )
            )
        else:
            expected.append((*request_fields, "unknown_report", None, None, None, None))
    assert_same_rows(as_tuples(dataset.result(job)), expected)


@register_property_check("periodic_report")
def periodic_report(job, dataset):
    sections_by_request = get_requested_sections(dataset)
    periods = index_rows_by_key(
        compute_expected_with_sql("reporting_period", dataset.folder).to_pylist(),
        "product",
    )
    volumes = index_rows_by_key(
        compute_expected_with_sql("case_volume", dataset.folder).to_pylist(), "product"
    )
    requests = [
        row
        for row in table_rows(dataset.folder, "report_requests")
        if row["report_id"] == "PERIODIC"
    ]
    reports = index_rows_by_key(dataset.rows(job), "request_id", "product")
    assert reports.keys() == index_rows_by_key(requests, "request_id", "product").keys()
    for (request_id, product), report in reports.items():
        sections = sections_by_request[request_id]
        defaults = {
            "start_date": "Unknown",
            "end_date": "Unknown",
            "total_cases": 0,
            "serious_cases": 0,
        }
        expected = defaults | periods.get((product,), {}) | volumes.get((product,), {})
        assert [report[name] for name in defaults] == [
            expected[name] for name in defaults
        ]
        assert (report["sections"], report["flagged_sections"]) == (len(sections), 0)
        header = f"# {sections[0]['report_title']}\n**Reporting Period**: {expected['start_date']} to {expected['end_date']}\n\n---\n"
        footer_pattern = (
            r"\n## 7\. History of Actions\n.+\n\n## 8\. Case Index / Listing\n.+\n"
        )
        assert re.fullmatch(
            re.escape("\n".join([header, *format_markdown_sections(sections)]))
            + footer_pattern,
            report["markdown"],
        )


@register_property_check("review_sample")
def review_sample(job, dataset):
    latest_drafts = run_sql(
        dataset.folder,
        "SELECT draft_id, run_id, report_id, product, section_ord, section_id, generated_text, evidence_packet "
        "FROM draft_sections QUALIFY draft_id = max(draft_id) OVER (PARTITION BY run_id, report_id, section_ord)",
    )
    sample = as_tuples(dataset.result(job))
    sampled_keys = {row[1:3] for row in sample}
    report_count = len({row[1:3] for row in as_tuples(latest_drafts)})
    assert_same_rows(
        sample, [row for row in as_tuples(latest_drafts) if row[1:3] in sampled_keys]
    )
    assert abs(len(sampled_keys) - 0.05 * report_count) <= 1 + 4 * math.sqrt(
        0.0475 * report_count
    )


@register_property_check("approx_case_counts")
def approx_case_counts(job, dataset):
    exact_counts = run_sql(
        dataset.folder,
        "SELECT patient_reaction_reactionmeddrapt AS reaction, period, count(*) n, count(DISTINCT safetyreportid) ids "
        "FROM (SELECT *, unnest(['all', year(make_timestamp(epoch_us(loaded_at)))::VARCHAR]) AS period FROM icsr_rows) "
        "WHERE safetyreportid IS NOT NULL AND reaction IS NOT NULL GROUP BY ALL",
    )
    expected, actual = (
        index_rows_by_key(rows, "reaction", "period")
        for rows in (exact_counts.to_pylist(), dataset.rows(job))
    )
    assert actual.keys() == expected.keys()
    for key, expected_row in expected.items():
        assert actual[key]["row_count"] == expected_row["n"]
        assert abs(actual[key]["approx_cases"] - expected_row["ids"]) <= max(
            0.05 * expected_row["ids"], 2
        )


@register_property_check("approx_age_quantiles")
def approx_age_quantiles(job, dataset):
    deduplicated_row_seqs = set(
        compute_expected_with_sql("dedup_cases", dataset.folder)["row_seq"].to_pylist()
    )
    ages_by_product = defaultdict(list)
    for row in compute_expected_with_sql(
        "clean_event_rows", dataset.folder
    ).to_pylist():
        if row["row_seq"] in deduplicated_row_seqs and row["age_group"]:
            ages_by_product[row["product"]].append(row["age"])
    assert {row["product"]: row["cases"] for row in dataset.rows(job)} == {
        product: len(ages_by_product[product]) for product in ages_by_product
    }
    for row in dataset.rows(job):
        ranked_ages, n = (
            list(enumerate(sorted(ages_by_product[row["product"]]), 1)),
            row["cases"],
        )
        for quantile, column in (
            (0.25, "age_q1"),
            (0.5, "age_median"),
            (0.75, "age_q3"),
        ):
            assert row[column] in [
                age
                for rank, age in ranked_ages
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]


@register_property_check("approx_frequent_reactions")
def approx_frequent_reactions(job, dataset):
    sql = "SELECT patient_reaction_reactionmeddrapt r, count(*) FROM icsr_rows WHERE lower(serious) = 'serious'"
    exact_counts = dict(
        as_tuples(run_sql(dataset.folder, sql + " AND r IS NOT NULL GROUP BY r"))
    )
    total = sum(exact_counts.values())
    actual = index_rows_by_key(dataset.rows(job), "reaction")
    assert {
        (reaction,) for reaction, n in exact_counts.items() if n >= 0.005 * total
    } <= actual.keys()
    for (reaction,), row in actual.items():
        assert row["total_rows"] == total and exact_counts[reaction] >= 0.004 * total
        assert abs(row["approx_rows"] - exact_counts[reaction]) <= 0.001 * total


@register_property_check("seriousness_classifier")
def seriousness_classifier(job, dataset):
    deduplicated_row_seqs = set(
        compute_expected_with_sql("dedup_cases", dataset.folder)["row_seq"].to_pylist()
    )
    expected = []
    for row in table_rows(dataset.folder, "icsr_rows"):
        label = {"serious": True, "not serious": False}.get(
            (row["serious"] or "").lower()
        )
        if row["row_seq"] in deduplicated_row_seqs and (
            label is None or row["loaded_at"].year >= 2025
        ):
            expected.append(
                (row["row_seq"], row["product"], row["safetyreportid"], label)
            )
    assert_same_rows([row[:-1] for row in as_tuples(dataset.result(job))], expected)
    assert all(0 <= row["probability"] <= 1 for row in dataset.rows(job))
    if len(deduplicated_row_seqs) - len(expected) >= 5_000:
        holdout_rows = [row for row in dataset.rows(job) if row["label"] is not None]
        assert compute_roc_auc(holdout_rows, "label") >= 0.72
        assert abs(
            sum(row["probability"] - row["label"] for row in holdout_rows)
        ) <= 0.05 * len(holdout_rows)


@register_property_check("draft_rejection_model")
def draft_rejection_model(job, dataset):
    expected = run_sql(
        dataset.folder,
        "SELECT draft_id, last(decision = 'reject' ORDER BY decided_at, review_id) FROM draft_sections LEFT JOIN "
        "(FROM review_decisions WHERE decision IN ('approve', 'reject')) USING (draft_id) "
        "WHERE generated_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY draft_id",
    )
    assert_same_rows(
        [row[:-1] for row in as_tuples(dataset.result(job))], as_tuples(expected)
    )
    assert all(0 <= row["probability"] <= 1 for row in dataset.rows(job))
    # Review decisions in the edge-case dataset are random, so there is no signal for the model to learn.
    if dataset.name == "sample":
        assert compute_roc_auc(dataset.rows(job), "rejected") >= 0.75


@register_property_check("draft_faults")
def draft_faults(job, dataset):
    percentages = defaultdict(set)
    for draft_id, _, token, verdict in compute_expected_with_brute_force(
        "percentage_check", dataset.folder
    ):
        percentages[draft_id, verdict].add(token)
    misattributed_ids = {
        row[0]
        for row in compute_expected_with_brute_force(
            "misattributed_counts", dataset.folder
        )
    }
    ungrounded_term_ids = {
        row[0]
        for row in compute_expected_with_brute_force("term_grounding", dataset.folder)
    }
    expected = []
    for draft in table_rows(dataset.folder, "draft_sections"):
        draft_id = draft["draft_id"]
        text = draft["generated_text"]
        packet = draft["evidence_packet"]
        error_flags = (
            check.is_failed_generation(text),
            check.parse_packet(packet) is None,
        )
        supported_numbers = check.get_supporting_paths(
            packet, check.STRICT_NUMBER_PATTERN
        )
        unsupported_flags = {False: False, True: False}
        for match in (
            () if any(error_flags) else check.STRICT_NUMBER_PATTERN.finditer(text)
        ):
            number = match[0].replace(",", "")
            is_derived_percentage = (
                text.startswith("%", match.end())
                and number in percentages[draft_id, "derived"]
            )
            unsupported_flags[
                not check.STANDARD_NUMBER_PATTERN.fullmatch(match[0])
            ] |= (number not in supported_numbers and not is_derived_percentage)
        id_fields = draft_id, draft["run_id"], draft["report_id"], draft["section_id"]
        other_flags = (
            bool(percentages[draft_id, "wrong"]),
            draft_id in misattributed_ids,
            draft_id in ungrounded_term_ids and not any(error_flags),
        )
        expected.append(
            (*id_fields, *error_flags, *unsupported_flags.values(), *other_flags)
        )
    assert_same_rows(as_tuples(dataset.result(job)), expected)


def get_validated_sections(job, dataset):
    """Validate a job's section keys, evidence packets and generated text, then return its rows grouped by request."""
    packets = index_rows_by_key(
        compute_expected_with_sql("evidence_packets", dataset.folder).to_pylist(),
        "request_id",
        "section_ord",
    )
    actual = index_rows_by_key(dataset.rows(job), "request_id", "section_ord")
    rows_by_request = defaultdict(list)
    assert actual.keys() == packets.keys()
    for key, row in actual.items():
        assert (
            row == {name: packets[key].get(name, value) for name, value in row.items()}
            and row["is_grounded"]
        )
        assert_offline_text(row["generated_text"], row["evidence_packet"])
        rows_by_request[key[0]].append(row)
    return rows_by_request.values()


@register_property_check("generation_outage_recovery")
def generation_outage_recovery(job, dataset):
    prompts = index_rows_by_key(
        compute_expected_with_sql("build_prompts", dataset.folder).to_pylist(),
        "request_id",
        "section_ord",
    )
    timed_out_keys = {
        key
        for key, prompt in prompts.items()
        if "top_serious_reactions" in prompt["user_message"]
    }
    assert timed_out_keys
    for rows in get_validated_sections(job, dataset):
        failures = [
            (row["request_id"], row["section_ord"]) in timed_out_keys for row in rows
        ]
        for row, failed in zip(rows, failures):
            expected_after_retry = (
                "[Error generating content: no answer in time]",
                "no answer in time",
                True,
                2,
            )
            attempt_history = (
                row["first_text"],
                row["first_error"],
                row["warned"],
                row["drafted_in"],
            )
            assert attempt_history == (
                expected_after_retry
                if failed
                else (row["generated_text"], None, False, 1)
            )
            assert row["first_status"] == (
                "failed"
                if all(failures)
                else "partial" if any(failures) else "complete"
            )


@register_property_check("stale_report_refresh")
def stale_report_refresh(job, dataset):
    cutoff_subquery = (
        "(FROM icsr_rows WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"
    )
    previous_result = run_sql(
        dataset.folder,
        get_equivalent_sql("evidence_packets").replace("icsr_rows", cutoff_subquery),
    )
    previous_packets = index_rows_by_key(
        previous_result.to_pylist(), "request_id", "section_ord"
    )
    assert {row["action"] for row in dataset.rows(job)} == {"kept", "redrafted"}
    for rows in get_validated_sections(job, dataset):
        for row in rows:
            assert (
                row["previous_packet"]
                == previous_packets[row["request_id"], row["section_ord"]][
                    "evidence_packet"
                ]
            )
            assert_offline_text(row["previous_text"], row["previous_packet"])
            assert (row["action"] == "kept") == (
                row["previous_packet"] == row["evidence_packet"]
            )
            assert (
                row["action"] == "redrafted"
                or row["previous_text"] == row["generated_text"]
            )
            assert row["report_rewritten"] == any(
                section["action"] == "redrafted" for section in rows
            )


@register_property_check("extended_analysis_report")
def extended_analysis_report(job, dataset):
    def get_expected_rows(analysis, *sort_keys):
        return (
            compute_expected_with_sql(analysis, dataset.folder)
            .sort_by(list(sort_keys))
            .to_pylist()
        )

    counts = defaultdict(Counter)
    table_names = ("icsr_rows", "report_requests")
    products = {
        row["product"]
        for name in table_names
        for row in table_rows(dataset.folder, name)
    }
    for product in products:
        counts[product, 1].update(on_time=0, late=0, inconsistent=0, undated=0)
    analyses = (
        "fifteen_day_alerts",
        "monthly_case_trend",
        "emerging_reactions",
        "organ_class_tabulation",
    )
    for row in get_expected_rows(analyses[0], ("status", "ascending")):
        counts[row["product"], 1][row["status"]] += 1
    for row in get_expected_rows(analyses[1], ("month_start", "ascending")):
        counts[row["product"], 2][row["month_start"].isoformat()[:7]] = row["cases"]
    for row in get_expected_rows(analyses[2], ("ord", "ascending")):
        counts[row["product"], 3][row["reaction"]] = row["increase"]
    for row in get_expected_rows(
        analyses[3], ("row_count", "descending"), ("organ_class", "ascending")
    ):
        counts[row["product"], 4][row["organ_class"]] = row["row_count"]

    actual = index_rows_by_key(dataset.rows(job), "product", "section_ord")
    assert actual.keys() == {
        (product, section_ord) for product in products for section_ord in (1, 2, 3, 4)
    }
    for (product, section_ord), row in actual.items():
        packet = json.dumps(
            {analyses[section_ord - 1]: counts[product, section_ord]},
            separators=(",", ":"),
            ensure_ascii=False,
        )
        assert (row["section_id"], row["evidence_packet"], row["is_grounded"]) == (
            analyses[section_ord - 1],
            packet,
            True,
        )
        assert all(
            label in row["generated_text"] for label in counts[product, section_ord]
        )


@register_property_check("workbook_configured_reports")
def workbook_configured_reports(job, dataset):
    specs = table_rows(dataset.folder, "report_specs")
    reports = index_rows_by_key(dataset.rows(job), "file_id", "report_id")
    workbooks = list(
        _iter_valid_workbook_facts(partial(table_rows, dataset.folder), top=5)
    )
    assert len(reports) == len(workbooks) * len(specs)
    for ((file_id, product), facts), spec in itertools.product(workbooks, specs):
        report, sections = reports[file_id, spec["report_id"]], spec["sections"]
        unknown_key_template = "Warning: Key {} not found in deterministic analyzer."
        packets = [
            {
                key: facts.get(key, unknown_key_template.format(key))
                for key in section["evidence_keys"]
            }
            for section in sections
        ]
        assert report["packets"] == json.dumps(
            packets, separators=(",", ":"), ensure_ascii=False
        )
        markdown_patterns = [
            re.escape(f"# {spec['title']}\n"),
            *(re.escape(f"## {section['title']}\n") + "(.+)\n" for section in sections),
        ]
        texts = re.fullmatch(
            "\n".join(markdown_patterns), report["markdown"], re.DOTALL
        ).groups()
        summary = (
            report["product"],
            report["sections"],
            report["flagged_sections"],
            report["unsupported_numbers"],
        )
        if spec["report_id"] == "PLANTED":
            assert set(texts) == {"The period saw 99,999 unlisted events."}
            assert summary == (product, len(sections), len(sections), "99999")
        else:
            assert summary == (product, len(sections), 0, "")
            for text, packet in zip(texts, packets):
                assert_offline_text(text, json.dumps(packet))


@register_property_check(*list_sql_jobs())
def equals_sql(job, dataset):
    expected = compute_expected_with_sql(job, dataset.folder)
    assert expected.num_rows > 0
    assert dataset.result(job).column_names == expected.column_names
    assert_same_rows(as_tuples(dataset.result(job)), as_tuples(expected))


@register_property_check(*BRUTE_FORCE_JOBS)
def equals_brute_force(job, dataset):
    result = dataset.result(job)
    expected = compute_expected_with_brute_force(job, dataset.folder)
    if job == "workbook_periodic_report":
        for row in result.to_pylist():
            assert_offline_text(row["generated_text"], row["evidence_packet"])
        result = result.drop_columns("generated_text")
    assert expected
    assert_same_rows(as_tuples(result), expected)


@pytest.mark.parametrize(
    "wrong", [[], [(1, 0.5)] * 2, [(2, 0.5)], [(1, 0.5001)], [(1, None)], [(1,)]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, 0.5)])


def test_offline_jobs_handle_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, str(tmp_path)).collect()), OFFLINE_JOBS.values()
        )
    # Only portfolio_demographics returns rows for empty input: one for each of the three age bands.
    assert {name: count for name, count in zip(OFFLINE_JOBS, row_counts) if count} == {
        "portfolio_demographics": 3
    }
