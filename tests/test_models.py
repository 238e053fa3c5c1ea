"""Tests for trained and hosted models. No network requests are made; API keys, URLs and responses are fake."""

import time
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import lit

from casewright.columns import CRITERIA
from casewright.functions.fields import utc_midnight
from casewright.models import logistic, rejection, seriousness
from casewright.models.chat import ChatModel
from casewright.operators.cleaning import clean_events
from casewright.operators.generation import GeneratorNotReady
from casewright.operators.judging import judge_by_model
from casewright.operators.review import sample_reports
from casewright.queries import JOBS_REQUIRING_MODEL, discover_jobs
from casewright.queries.reports import hosted_model_narratives
from casewright.session import derive_session
from tests.builders import table, collect_sorted_tuples, utc_datetime

COMPLETIONS_URL = "https://models.invalid/v1/chat/completions"


def make_completion_response(text):
    return {"choices": [{"message": {"content": text}}]}


def test_saved_seriousness_model_reproduces_scores_and_ignores_seriousness_flags(
    spark, tmp_path
):
    training_rows = [
        {"outcome": "fatal", "serious": "serious"},
        {"outcome": "recovered", "serious": "not serious"},
    ] * 40
    scoring_rows = [
        {"outcome": outcome, "loaded_at": utc_datetime(2025, 1, 1)}
        for outcome in ("fatal", "recovered", "unseen", None)
    ]
    events_df = table(
        spark,
        "icsr_rows",
        [
            row | {"id": str(index)}
            for index, row in enumerate(training_rows + scoring_rows)
        ],
    )
    triaged_df = seriousness.triage_cases(
        clean_events(events_df), utc_midnight(2025), tmp_path
    )
    scores = collect_sorted_tuples(triaged_df.select("row_seq", "probability"))
    fatal, recovered, unseen, missing = (probability for _, probability in scores)
    assert recovered < 0.3 < unseen == pytest.approx(missing) and missing < 0.7 < fatal

    flags = {"serious": lit("serious")} | dict.fromkeys(CRITERIA, lit("yes"))
    flagged_df = events_df.filter("row_seq > 80").withColumns(flags)
    rescored_df = seriousness.score_cases(
        logistic.load_model(spark, tmp_path),
        seriousness.build_case_features(clean_events(flagged_df)),
    )
    assert collect_sorted_tuples(rescored_df.select("row_seq", "probability")) == scores


def test_saved_rejection_model_scores_new_drafts(spark, tmp_path):
    draft_rows = [
        {"text": "3 cases", "packet": "[3]"},
        {"text": "4 cases", "packet": "[3]"},
    ]
    drafts_df = table(
        spark,
        "draft_sections",
        draft_rows * 20
        + [draft | {"generated_at": utc_datetime(2025, 7, 1)} for draft in draft_rows],
    )
    # The labels on the two holdout drafts contradict all the others and must not leak into training.
    labels = ["approve", "reject"] * 20 + ["reject", "approve"]
    decisions_df = table(
        spark,
        "review_decisions",
        [
            {"draft_id": draft_id, "decision": label}
            for draft_id, label in enumerate(labels, 1)
        ],
    )
    queue = collect_sorted_tuples(
        rejection.rank_review_queue(
            drafts_df, decisions_df, utc_midnight(2025, 7), tmp_path
        )
    )
    assert (
        [row[:2] for row in queue] == [(41, True), (42, False)]
        and queue[0][2] < 0.3
        and queue[1][2] > 0.7
    )
    rescored_df = rejection.score_drafts(
        logistic.load_model(spark, tmp_path), drafts_df.filter("draft_id > 40")
    )
    assert collect_sorted_tuples(rescored_df) == [
        (draft_id, probability) for draft_id, _, probability in queue
    ]


def test_review_sample_is_stable_when_reports_are_added(spark):
    drafts_df = table(
        spark, "draft_sections", [{"run_id": run_id} for run_id in range(2_000)]
    )

    def sample_run_ids(df, **options):
        return {row.run_id for row in sample_reports(df, **options).collect()}

    sampled_ids = sample_run_ids(drafts_df, share=0.2)
    assert 330 < len(sampled_ids) < 470 and sampled_ids != sample_run_ids(
        drafts_df, share=0.2, seed=1
    )
    assert sample_run_ids(
        drafts_df.filter("run_id < 500").repartition(5), share=0.2
    ) == {run_id for run_id in sampled_ids if run_id < 500}
    assert (
        len(sample_run_ids(drafts_df, share=0)),
        len(sample_run_ids(drafts_df, share=1)),
    ) == (0, 2_000)


def test_chat_requests_are_rate_limited_and_retried(monkeypatch):
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")
    requests, error_statuses = [], [429, 503]

    def fake_post(url, body, headers, timeout):
        requests.append((time.time(), body, headers))
        if error_statuses:
            raise HTTPError(url, error_statuses.pop(0), "busy", {}, None)
        return make_completion_response("Done.")

    model = ChatModel(
        COMPLETIONS_URL,
        "small",
        "MADE_UP_KEY",
        calls_per_minute=2_400,
        concurrency=2,
        post=fake_post,
    )
    assert [model("rules", "task"), model("rules", "task")] == ["Done.", "Done."]
    messages = [
        {"role": "system", "content": "rules"},
        {"role": "user", "content": "task"},
    ]
    assert requests[0][1] == {"model": "small", "messages": messages, "temperature": 0}
    assert requests[0][2] == {"Authorization": "Bearer not-a-real-key"}
    delays = [
        current[0] - previous[0] for previous, current in zip(requests, requests[1:])
    ]
    assert all(
        delay >= 0.9 * min_delay
        for delay, min_delay in zip(delays, [0.05, 0.1, 0.05], strict=True)
    )


@pytest.mark.parametrize(("status", "expected_calls"), [(401, 1), (429, 3)])
def test_chat_model_raises_on_non_retryable_error_or_exhausted_retries(
    status, expected_calls
):
    calls = []

    def fake_post(url, *_):
        calls.append(url)
        raise HTTPError(url, status, "refused", {}, None)

    with pytest.raises(HTTPError):
        ChatModel(
            COMPLETIONS_URL, "small", calls_per_minute=1e6, retries=2, post=fake_post
        )("rules", "task")
    assert len(calls) == expected_calls


def test_chat_model_loads_from_session_config(spark):
    settings = {"url": COMPLETIONS_URL, "model": "small", "concurrency": "2"}
    session = derive_session(
        spark,
        {f"spark.casewright.writer.{name}": value for name, value in settings.items()},
    )
    assert ChatModel.from_settings(session, "writer") == ChatModel(
        COMPLETIONS_URL, "small", concurrency=2
    )


@pytest.mark.parametrize("job", JOBS_REQUIRING_MODEL)
def test_model_jobs_raise_when_no_model_is_configured(spark, awkward_dir, job):
    with pytest.raises(GeneratorNotReady, match="No model is named"):
        discover_jobs()[job](spark, awkward_dir)


def test_missing_api_key_fails_before_any_request(spark, awkward_dir, tmp_path):
    model = ChatModel(
        COMPLETIONS_URL,
        "small",
        "MADE_UP_UNSET_KEY",
        post=lambda *_: (tmp_path / "called").touch(),
    )
    with pytest.raises(GeneratorNotReady, match="MADE_UP_UNSET_KEY"):
        hosted_model_narratives(spark, awkward_dir, model)
    assert not (tmp_path / "called").exists()


def test_hosted_model_drafts_are_checked_for_grounding(spark, awkward_dir):
    response = make_completion_response(" About 4,321 cases. ")
    model = ChatModel(
        COMPLETIONS_URL, "small", calls_per_minute=1e6, post=lambda *_: response
    )
    drafts_df = hosted_model_narratives(spark, awkward_dir, model)
    results_df = drafts_df.select(
        "generated_text", "is_grounded", "unsupported_numbers", "drafted_by"
    ).distinct()
    assert collect_sorted_tuples(results_df) == [
        ("About 4,321 cases.", False, "4321", "small")
    ]


def test_judge_by_model_parses_responses_into_verdicts(spark):
    responses = {
        "a": "SUPPORTED. It matches.",
        "b": "**Unsupported**: 4 is not there.",
        "c": "Hard to say.",
    }

    def fake_judge(system_message, user_message):
        return responses[user_message[-1]]

    drafts_df = table(
        spark,
        "draft_sections",
        [{"text": text, "packet": "{}"} for text in ("a", "b", "c", "d", None)],
    )
    assert collect_sorted_tuples(judge_by_model(drafts_df, fake_judge)) == [
        (1, "supported", "It matches."),
        (2, "unsupported", "4 is not there."),
        (3, "undecided", "Hard to say."),
        (4, "undecided", "[Error generating content: 'd']"),
        (5, "failed_draft", None),
    ]
