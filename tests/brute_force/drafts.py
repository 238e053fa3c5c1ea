"""Brute-force reference implementations of the jobs that read stored drafts."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.brute_force import text as check


def _find_unsupported_numbers(draft, pattern=check.STANDARD_NUMBER_PATTERN):
    return check.find_unsupported_numbers(
        draft["generated_text"], draft["evidence_packet"], pattern
    )


def _group_sections_by_report(table):
    reports = defaultdict(dict)
    for draft in sorted(table("draft_sections"), key=lambda draft: draft["draft_id"]):
        reports[draft["run_id"], draft["report_id"]][draft["section_ord"]] = draft
    return {key: dict(sorted(sections.items())) for key, sections in reports.items()}


def _group_calls_by_draft(table):
    calls = defaultdict(list)
    for call in {call["call_id"]: call for call in table("retry_calls")}.values():
        calls[call["draft_id"]].append(call)
    for draft_calls in calls.values():
        draft_calls.sort(key=lambda call: (call["called_at"], call["call_id"]))
    return calls


def _get_reply_text(call):
    return (
        call["reply_text"].strip()
        if call["status_code"] == 200 and call["reply_text"] is not None
        else None
    )


def _safe_divide(part, total):
    return part / total if total else None


def _drop_nested_spans(spans):
    spans = list(spans)
    return [
        (start, stop, name)
        for start, stop, name in spans
        if not any(
            left <= start and stop <= right and right - left > stop - start
            for left, right, _ in spans
        )
    ]


def extract_numbers(table):
    for draft in table("draft_sections"):
        for position, token in enumerate(
            check.extract_number_tokens(draft["generated_text"]), 1
        ):
            yield draft["draft_id"], position, token


def evidence_numbers(table):
    for draft in table("draft_sections"):
        for number in check.get_supporting_paths(draft["evidence_packet"]):
            yield draft["draft_id"], number


def grounding_verdict(table):
    for draft in table("draft_sections"):
        number_lists = (
            check.extract_number_tokens(draft["generated_text"]),
            check.get_supporting_paths(draft["evidence_packet"]),
            _find_unsupported_numbers(draft),
        )
        yield draft["draft_id"], not number_lists[2], *map(check.joined, number_lists)


def ungrounded_sections(table):
    for draft in table("draft_sections"):
        identifiers = [
            draft[name]
            for name in ("draft_id", "run_id", "report_id", "product", "section_id")
        ]
        for number in _find_unsupported_numbers(draft):
            yield *identifiers, number, check.extract_number_tokens(
                draft["generated_text"]
            ).count(number)


def strict_grounding_gaps(table):
    for draft in table("draft_sections"):
        standard = _find_unsupported_numbers(draft)
        strict = _find_unsupported_numbers(draft, check.STRICT_NUMBER_PATTERN)
        if standard != strict:
            yield draft["draft_id"], check.joined(standard), check.joined(
                strict
            ), not standard


def percentage_check(table):
    for draft in table("draft_sections"):
        text, packet = draft["generated_text"] or "", draft["evidence_packet"]
        total_cases = dict(check.extract_integer_members(packet, "case_volume")).get(
            "total_cases", 0
        )
        numbers = [
            number
            for _, kind, number in check.flatten_packet(packet)
            if kind == "number"
        ]
        counts = [
            int(number)
            for number in numbers
            if re.fullmatch(r"-?\d+", number) and 0 <= int(number) <= total_cases
        ]
        for position, match in enumerate(
            check.STANDARD_NUMBER_PATTERN.finditer(text), 1
        ):
            if text.startswith("%", match.end()):
                token = match[0].replace(",", "")
                tolerance = Fraction(1, 2 * 10 ** len(token.partition(".")[2]))
                if total_cases <= 0:
                    verdict = "no_base"
                elif token.isascii() and any(
                    abs(Fraction(100 * n, total_cases) - Fraction(token)) <= tolerance
                    for n in counts
                ):
                    verdict = "derived"
                else:
                    verdict = "wrong"
                yield draft["draft_id"], position, token, verdict


def term_grounding(table):
    names = [
        term["term_name"]
        for term in table("reaction_terms")
        if term["term_kind"] in ("preferred", "synonym")
    ]
    terms = {tuple(check.words(name)) for name in names} - {()}
    term_lengths = set(map(len, terms))
    for draft in table("draft_sections"):
        words = tuple(check.words(draft["generated_text"]))
        ngrams = [
            (i, i + n, words[i : i + n])
            for n in term_lengths
            for i in range(len(words) - n + 1)
        ]
        evidence_keys = {
            tuple(check.words(key))
            for _, kind, key in check.flatten_packet(draft["evidence_packet"])
            if kind == "key"
        }
        mentions = Counter(
            term
            for *_, term in _drop_nested_spans(
                span for span in ngrams if span[2] in terms
            )
        )
        yield from (
            (draft["draft_id"], " ".join(term), n)
            for term, n in mentions.items()
            if term not in evidence_keys
        )


def evidence_similarity(table):
    def count_words(*texts):
        return Counter(
            word
            for text in texts
            for word in check.words(re.sub(r"(?<=\d),(?=\d)", "", text or ""))
        )

    for draft in table("draft_sections"):
        text_counts, evidence_counts = count_words(
            draft["generated_text"]
        ), count_words(
            *[text for *_, text in check.flatten_packet(draft["evidence_packet"])]
        )
        norm_product = math.hypot(*text_counts.values()) * math.hypot(
            *evidence_counts.values()
        )
        yield draft[
            "draft_id"
        ], text_counts.total(), evidence_counts.total(), _safe_divide(
            sum(text_counts[w] * evidence_counts[w] for w in text_counts), norm_product
        )


def sentence_trace(table):
    for draft in table("draft_sections"):
        supporting_paths = check.get_supporting_paths(draft["evidence_packet"])
        for position, sentence in enumerate(
            re.split(r"(?<=[.!?])\s+", draft["generated_text"] or ""), 1
        ):
            for token in set(check.extract_number_tokens(sentence)):
                paths = "; ".join(sorted(supporting_paths.get(token, ())))
                yield draft[
                    "draft_id"
                ], position, sentence, token, token in supporting_paths, paths


def misattributed_counts(table):
    for draft in table("draft_sections"):
        text, counts = (draft["generated_text"] or "").lower(), defaultdict(set)
        for name, count in check.extract_integer_members(
            draft["evidence_packet"], "top_reactions", "top_serious_reactions"
        ):
            counts[name.lower()].add(count)
        spans = [
            (start, start + len(name), name)
            for name in filter(None, counts)
            for start in range(len(text))
            if text.startswith(name, start)
            and not text[max(start - 1, 0) : start].isalnum()
            and not text[start + len(name) :][:1].isalnum()
        ]
        numbers = [
            (match.start(), match[0].replace(",", ""))
            for match in check.STANDARD_NUMBER_PATTERN.finditer(text)
        ]
        claims = {
            (
                name,
                next(
                    (number for start, number in numbers if stop <= start < stop + 20),
                    None,
                ),
            )
            for _, stop, name in _drop_nested_spans(spans)
        }
        supporting_paths = check.get_supporting_paths(draft["evidence_packet"])
        for name, claim in claims:
            expected = [str(count) for count in sorted(counts[name])]
            if claim is not None and claim not in expected:
                yield draft["draft_id"], name, claim, ",".join(
                    expected
                ), claim in supporting_paths


def hallucination_scores(table):
    for key, sections in _group_sections_by_report(table).items():
        total_numbers = sum(
            len(set(check.extract_number_tokens(draft["generated_text"])))
            for draft in sections.values()
        )
        unsupported_counts = [
            len(_find_unsupported_numbers(draft)) for draft in sections.values()
        ]
        yield *key, len(sections), sum(
            map(bool, unsupported_counts)
        ), total_numbers, sum(unsupported_counts), _safe_divide(
            sum(unsupported_counts), total_numbers
        )


def grounding_dashboard(table):
    groups = defaultdict(Counter)
    for draft in table("draft_sections"):
        outcome = (
            "failed"
            if check.is_failed_generation(draft["generated_text"])
            else "flagged" if _find_unsupported_numbers(draft) else "fine"
        )
        dimensions = {
            name: draft[name] for name in ("model_name", "report_id", "section_id")
        }
        for dimension, value in (
            dimensions | {"month": f"{draft['generated_at']:%Y-%m}", "all": "all"}
        ).items():
            groups[dimension, "(none)" if value is None else value][outcome] += 1
    for key, counts in groups.items():
        yield *key, counts.total(), counts["failed"], counts["flagged"], _safe_divide(
            counts["flagged"], counts.total() - counts["failed"]
        )


def verdict_rollup(table):
    for key, sections in _group_sections_by_report(table).items():
        for position, draft in enumerate(sections.values(), 1):
            unsupported = _find_unsupported_numbers(draft)
            yield *key, position, draft["section_id"], draft[
                "generated_text"
            ], not unsupported, check.joined(unsupported)


def publish_gate(table):
    specs = {spec["report_id"]: spec for spec in table("report_specs")}
    for (run_id, report_id), sections in _group_sections_by_report(table).items():
        spec = specs.get(report_id)
        num_missing = spec and len(
            set(range(1, len(spec["sections"]) + 1)) - set(sections)
        )
        num_failed = sum(
            check.is_failed_generation(draft["generated_text"])
            for draft in sections.values()
        )
        num_flagged = sum(
            bool(_find_unsupported_numbers(draft)) for draft in sections.values()
        )
        reasons = {
            "unknown_report": not spec,
            "incomplete": num_missing,
            "generation_error": num_failed,
            "ungrounded": num_flagged,
        }
        yield run_id, report_id, num_missing, num_failed, num_flagged, next(
            filter(reasons.get, reasons), "published"
        )


def stream_publish_gate(table):
    specs = {spec["report_id"]: spec for spec in table("report_specs")}
    reports = _group_sections_by_report(table)
    for run_id, report_id, *_, status in publish_gate(table):
        sections = reports[run_id, report_id]
        if status == "published":
            outline = enumerate(specs[report_id]["sections"], 1)
            blocks = [
                f"## {section['title']}\n{sections[position]['generated_text']}\n"
                for position, section in outline
            ]
            markdown = "\n".join([f"# {specs[report_id]['title']}\n", *blocks])
            yield run_id, report_id, len(sections), "released", markdown
        elif status != "unknown_report":
            yield run_id, report_id, len(sections), (
                "waiting" if status == "incomplete" else "held"
            ), None


def stream_grounding_alerts(table):
    for draft in table("draft_sections"):
        failed = check.is_failed_generation(draft["generated_text"])
        unsupported = _find_unsupported_numbers(draft)
        if failed or unsupported:
            identifiers = [
                draft[name]
                for name in ("draft_id", "run_id", "report_id", "section_id")
            ]
            yield *identifiers, (
                "generation_error" if failed else "ungrounded"
            ), check.joined(unsupported)


def checker_reviewer_agreement(table):
    decisions = sorted(
        table("review_decisions"), key=lambda row: (row["decided_at"], row["review_id"])
    )
    latest_decisions = {
        row["draft_id"]: row["decision"]
        for row in decisions
        if row["decision"] in ("approve", "reject")
    }
    groups = defaultdict(Counter)
    for draft in table("draft_sections"):
        if draft["draft_id"] in latest_decisions:
            groups[draft["report_id"], draft["section_id"]][
                bool(_find_unsupported_numbers(draft)),
                latest_decisions[draft["draft_id"]],
            ] += 1
    for key, counts in groups.items():
        true_positives = counts[True, "reject"]
        false_positives = counts[True, "approve"]
        false_negatives = counts[False, "reject"]
        precision_recall = _safe_divide(
            true_positives, true_positives + false_positives
        ), _safe_divide(true_positives, true_positives + false_negatives)
        yield *key, true_positives, false_positives, false_negatives, counts[
            False, "approve"
        ], *precision_recall


def draft_retry_merge(table):
    calls = _group_calls_by_draft(table)
    for draft in table("draft_sections"):
        action = "kept"
        call_id = None
        text = draft["generated_text"]
        if check.is_failed_generation(text):
            action = "still_failed"
            for call in filter(_get_reply_text, calls[draft["draft_id"]]):
                action = "repaired"
                call_id = call["call_id"]
                text = _get_reply_text(call)
        yield draft[
            "draft_id"
        ], action, call_id, text, not check.find_unsupported_numbers(
            text, draft["evidence_packet"]
        )


def redraft_until_grounded(table):
    calls = _group_calls_by_draft(table)
    for draft in table("draft_sections"):
        attempts = [(None, draft["generated_text"])]
        attempts += [
            (call["call_id"], _get_reply_text(call))
            for call in calls[draft["draft_id"]]
        ]
        for num_retries, (call_id, text) in enumerate(attempts):
            if not check.is_failed_generation(
                text
            ) and not check.find_unsupported_numbers(text, draft["evidence_packet"]):
                yield draft["draft_id"], "accepted", num_retries, call_id, text
                break
        else:
            yield draft["draft_id"], "exhausted", len(attempts) - 1, None, None


def omitted_facts(table):
    for draft in table("draft_sections"):
        if not check.is_failed_generation(draft["generated_text"]):
            numbers = [
                (path, text)
                for path, kind, text in check.flatten_packet(draft["evidence_packet"])
                if kind == "number"
            ]
            facts = [
                (path, text)
                for path, text in numbers
                if re.fullmatch(r"[1-9]\d*", text)
            ]
            stated_numbers = set(
                check.extract_number_tokens(
                    draft["generated_text"], check.STRICT_NUMBER_PATTERN
                )
            )
            omitted_paths = [
                "/".join(path) for path, text in facts if text not in stated_numbers
            ]
            coverage = (len(facts) - len(omitted_paths)) / len(facts) if facts else None
            metrics = (
                len(facts),
                len(omitted_paths),
                "; ".join(sorted(set(omitted_paths))),
                coverage,
            )
            yield draft["draft_id"], draft["report_id"], draft["section_id"], *metrics
