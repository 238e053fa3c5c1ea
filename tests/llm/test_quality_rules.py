import base64
import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from casewright.llm.quality_rules import (
    DEFAULT_QUALITY_BOUNDS,
    QualityBounds,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from casewright.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_PROSE,
    make_documents_df,
    make_edge_case_rows,
    generate_random_prose,
    sort_rows,
    add_conflicting_columns,
    split_words,
)

RUSSIAN_TEXT = (
    "Утром в гавани было тихо, когда вернулись первые лодки. Рыбаки вышли в море ещё в полночь, и никто не хотел "
    "говорить о погоде. На причале женщина считала деревянные ящики, а её брат спорил с водителем о цене на лёд. "
    "К семи часам открылся рынок, и запах кофе поплыл через площадь к старому городу, где почти все ещё спали."
)
GREEK_TEXT = (
    "Το λιμάνι ήταν ήσυχο όταν γύρισαν οι πρώτες βάρκες. Οι ψαράδες είχαν βγει από τα μεσάνυχτα και κανείς δεν ήθελε "
    "να μιλήσει για τον καιρό. Στην προκυμαία μια γυναίκα μετρούσε ξύλινα κιβώτια, ενώ ο αδελφός της μάλωνε με έναν "
    "οδηγό για την τιμή του πάγου. Στις επτά άνοιξε η αγορά και η μυρωδιά του καφέ απλώθηκε στην πλατεία."
)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    repeated_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        repeated_lines,
        repeated_words,
        failed,
    )


def test_base_counts_match_reference_implementation(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    long_text = generate_random_prose(random.Random(4), 450_000)
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            "<a> #1 *$%&|",
            *map(" ".join, boundary_cases),
            long_text,
            "x" * 100_000,
            SAMPLE_PROSE,
        ]
    )
    assessed = assess_quality(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sort_rows(row[:7] for row in assessed) == sort_rows(
        (i, *compute_expected_counts(text)) for i, text in rows
    )
    assert not any(row.kept for row in assessed if row.base_failed)


def test_keeps_prose_in_any_script_and_rejects_low_quality_text_with_reason(spark):
    rng = random.Random(6)

    def generate_junk_text(make_word) -> str:
        return " ".join(make_word() for _ in range(120))

    # The low-quality samples are synthetic, deliberately corrupted text.
    cases = [
        (SAMPLE_PROSE, "en", "Latin", None),
        (RUSSIAN_TEXT, None, "Cyrillic", None),
        (GREEK_TEXT, "en", "Greek", None),
        (
            generate_junk_text(lambda: base64.b64encode(rng.randbytes(9)).decode()),
            "en",
            "Latin",
            "short_tokens",
        ),
        (SAMPLE_PROSE.replace(" ", " "), "en", "Latin", "byte_fallback"),
        (
            generate_junk_text(lambda: "".join(rng.choices(["spam", "free"], k=7))),
            "en",
            "Latin",
            "low_entropy",
        ),
        (SAMPLE_PROSE + " " + SAMPLE_PROSE, "en", "Latin", "repeated_words"),
        ("Too short.", "en", "Latin", "too_few_words"),
        (SAMPLE_PROSE, "xx", "xx-Latin", "long_tokens"),
    ]
    rules = QualityRules(
        bands={**DEFAULT_QUALITY_BOUNDS, "xx-Latin": QualityBounds(1.0, 2.0, 0.1)}
    )
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], "lang"
        )
    )
    assessed = (
        assess_quality(docs, rules).select("doc_id", "band", "reason", "kept").collect()
    )
    assert [row[1:] for row in sorted(assessed)] == [
        (band, reason, reason is None) for *_, band, reason in cases
    ]
    assert sorted(drop_low_quality(docs, rules).collect()) == sorted(
        docs.filter("doc_id < 3").collect()
    )


def test_language_bounds_are_derived_from_corpus_and_unaffected_by_duplicates(
    unhelpful_spark,
):
    rng = random.Random(9)
    prose_rows = [
        (doc_id, generate_random_prose(rng, 250), "en") for doc_id in range(60)
    ]
    menu_text = generate_random_prose(rng, 250).replace(" ", " |")
    rows = [
        *prose_rows,
        *[(doc_id, menu_text, "en") for doc_id in range(100, 160)],
        (200, menu_text, None),
    ]
    assessed = (
        assess_quality(make_documents_df(unhelpful_spark, rows, "lang"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.reason for row in assessed] == [None] * 60 + [
        "short_tokens_for_language"
    ] * 60 + [None]


def test_token_entropy_matches_full_text_tokenization(spark):
    ids = SentencePieceProcessor(
        model_proto=read_vocabulary("piece_bpe_32k.model")
    ).encode(SAMPLE_PROSE)
    expected_entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    metrics = assess_quality(make_documents_df(spark, [(1, SAMPLE_PROSE)])).first()
    assert metrics.token_entropy == pytest.approx(
        expected_entropy
    ) and metrics.chars_per_token >= len(SAMPLE_PROSE) / len(ids)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
