"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_rows
from wardstar.llm.corpus import DOCUMENTS
from wardstar.llm.jobs import personal_data_spans
from wardstar.llm.personal_data import find_entity_spans, sanitise
from wardstar.sources.readers import DataFrameSource


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
FRAGMENTS = (
    "a@b.c|x.y+z@mail.example.org|_|@|.|-|+| | |é|😀|﻿|\n|1|256|007|10.0.0.1|1.2.3|99999999999|(0)"
    "|4111 1111 1111 1111|4111-1111-1111-1112|+1 (555) 010-9999"
).split("|")


def reference_spans(text):
    rules = REFERENCE_RULES.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def test_entity_spans_match_reference_regexes(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25))
        for seed in range(600)
    ]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", find_entity_spans(col("text")))
        .collect()
    )
    assert {kind for _, spans in rows for kind, *_ in spans} == set(REFERENCE_RULES)
    for doc_id, spans in rows:
        assert [span[:3] for span in spans] == reference_spans(texts[doc_id]), texts[
            doc_id
        ]


def test_quasi_identifiers_are_redacted_or_generalised(spark):
    texts = [
        f"Please write to Zorvath at zv@example.org about order {i}." for i in range(9)
    ]
    texts += [
        "Please write to Quillon at 10.1.2.3 about the order.",
        "Please write to Zorvath about the order.",
    ]
    texts += ["Please write to us at once about the order."] * 800
    result_df = sanitise(create_documents_df(spark, enumerate(texts)))
    sanitised = dict(collect_rows(result_df, "doc_id", "sanitised_text"))
    assert sanitised[0] == "Please write to [REMOVED] at [EMAIL] about order 0."
    assert sanitised[9] == "Please write to Q. at [IP] about the order."
    assert [sanitised[doc_id] for doc_id in range(10, len(texts))] == texts[10:]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_quasi_identifiers_are_redacted_regardless_of_distance_from_entity(spark):
    filler = "asks about the order " * 10
    texts = (
        [f"Zorvath {filler}zorvath@example.org"] * 9
        + [f"{filler}Zorvath zorvath@example.org"]
        + [filler] * 200
    )
    rows = collect_rows(
        sanitise(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "sanitised_text",
        "spans",
    )
    sanitised = {doc_id: (text, len(spans)) for doc_id, text, spans in rows}
    assert sanitised[0] == (f"[REMOVED] {filler}[EMAIL]", 2)
    assert sanitised[9] == (f"{filler}[REMOVED] [EMAIL]", 2) and sanitised[10] == (
        filler,
        0,
    )


def test_reports_spans_for_edge_case_rows(spark):
    overlapping = "😀﻿ +1 192.168.10.1 and a@b.co﻿."
    pathological = (
        "a" * 200_000
        + " "
        + "1" * 200_000
        + " x@y"
        + ".z" * 50_000
        + " 1.1.1.1," * 5000
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (7, overlapping),
        (7, overlapping),
        (None, overlapping),
        (8, pathological),
    ]
    report = personal_data_spans(
        spark,
        DataFrameSource(spark, {DOCUMENTS.name: create_documents_df(spark, rows)}),
    ).collect()
    assert len(report) == len(rows)
    for row in report:
        if row.doc_id == 8:
            assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 5000, 0, 0)
            continue
        expected_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(dict(rows)[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
        assert row.sanitised_text == (
            "😀﻿ [PHONE] and [EMAIL]﻿."
            if expected_spans
            else dict(rows)[row.doc_id] or ""
        )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, "a@b.co")]))
    assert collect_sorted_rows(sanitise(docs_df), "doc_id", "sanitised_text") == [
        (1, "[EMAIL]")
    ]
    assert sanitise(create_documents_df(spark, [])).collect() == []
