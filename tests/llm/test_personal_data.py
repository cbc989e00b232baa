"""Tests for PII detection and redaction. All addresses and numbers are synthetic or standard examples."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from floorpulse.llm.personal_data import find_pii_spans, redact_documents
from floorpulse.llm.queries import personal_data_spans
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_summary(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def test_spans_match_reference_regexes_on_fuzzed_and_sample_text(
    spark, tmp_path, sample_dir
):
    fragments = [
        *"@..  --+()_😀é\n",
        "a",
        "0",
        "1",
        "255",
        "256",
        "0007",
        "a@b.c",
        "1.2.3",
        "+1 555",
        "4111111111111111",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(3000, 5000)
    ] + make_edge_case_documents()
    rows += zip(
        *pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    result_df = personal_data_spans(spark, write_corpus(tmp_path, documents=rows))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    expected = [reference_pii_summary(*row) for row in rows]
    assert all(
        sum(row[column_index] for row in expected) > 50 for column_index in range(1, 5)
    )
    assert_same_rows(result_df.drop("spans"), expected)


def test_spans_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 NOW": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB82WEST12345698765433": [],
        "4111 1111 1111 1111": [("card", 0.7)],
        "my CARD: 4111-1111-1111-1111": [("card", 1.0)],
        "discard 4111111111111111 from the invoice": [("card", 0.5)],
        "card 4111111111111112": [],
        "SSN 078-05-1120": [("ssn", 0.6)],
        "ssn 666-05-1120": [],
        f"ssn {'x' * 40} 078-05-1120": [],
        "TÉLÉPHONE (212) 555-0142": [("local_phone", 0.6)],
        "call about order 212-555-0142": [],
        "call +1 (212) 555-0142": [("phone", 1.0)],
    }
    spans_df = create_df(spark, "documents", list(enumerate(cases))).select(
        "text", find_pii_spans("text").alias("spans")
    )
    assert {
        text: [(span.kind, span.score) for span in spans]
        for text, spans in spans_df.collect()
    } == cases


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "😀 a@b.example\ufeff or 10.0.0.1": "😀 [EMAIL]\ufeff or [IP]",
        "x10.0.0.1x10.0.0.2@b.example!": "[EMAIL]!",
        "10.0.0.1, " * 30_000: "[IP], " * 30_000,
        "a@" + "b." * 100_000 + "c " + "7" * 200_000: "[EMAIL] " + "7" * 200_000,
        **{text: text for _, text in make_edge_case_documents()},
    }
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", list(enumerate(cases))), "spans", "start", "x"
    )
    redacted_df = redact_documents(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_no_documents(spark, tmp_path):
    assert personal_data_spans(spark, write_corpus(tmp_path)).isEmpty()
