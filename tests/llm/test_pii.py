"""Test identifier detection against reference regexes, and redaction of terms that disclose identifiers.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tellsign.llm import jobs
from tellsign.llm.identifiers import find_identifiers
from tellsign.llm.pii import DisclosurePolicy, disclosure_risks, sanitise
from tellsign.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    get_sample_data_dir,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda ip: all(int(octet) <= 255 for octet in ip.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: 9 <= len(extract_digits(number)) <= 15,
    ),
}
NON_PII_ROWS = [
    (100 + n, f"Write to the baker at home or ask, said guest {n}") for n in range(60)
]
RECURRING_DISCLOSURE = DisclosurePolicy(min_texts=2)
PII_ROWS = [
    (
        1,
        "Write to Quillon Bramble at q7@example.org or ask."
        + " the" * 40
        + " Bramble, brief",
    ),
    (2, "QUILLON bramble said: Q7@example.org"),
    (3, "Only once does Zebedee stand by z1@example.org"),
]


def reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, texts: list[str]) -> list[list[str]]:
    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(collect_rows(docs.select("doc_id", find_identifiers(F.col("text")))))
    return [
        ["{kind}:{start}:{end}".format(**span) for span in spans] for _, spans in rows
    ]


def test_spans_match_reference_patterns_on_random_input(spark):
    parts = [
        "a@b.c",
        "_x@y.z-",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é🙂",
        "\n",
        "1.2",
        ".256",
        ".0007",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (555) 010-0199",
        "10.0.0.1",
        "9",
        "00",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    assert detect_spans(spark, texts) == [reference_spans(text) for text in texts]


def test_long_repetitive_input_avoids_stack_overflow_and_excessive_backtracking(spark):
    texts = [
        "1 " * 200_000,
        "7" * 400_000 + ".1",
        "a" * 400_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    assert detect_spans(spark, texts) == [[], [], [], ["email:0:400003"]]


def test_disclosure_risk_is_pmi_divided_by_entity_information_content(spark):
    rows = [*NON_PII_ROWS, *PII_ROWS, PII_ROWS[1], (4, "a bramble bush")]
    risks = disclosure_risks(documents(spark, rows), policy=RECURRING_DISCLOSURE).drop(
        "entity"
    )

    def expected_risk(doc_freq: int) -> float:
        return math.log2(3 * len(rows) / (3 * doc_freq)) / math.log2(len(rows) / 3)

    assert_rows(
        risks,
        [
            ("quillon", 1.0),
            ("q…", 1.0),
            ("bramble", expected_risk(4)),
            ("b…", expected_risk(65)),
        ],
    )


def test_disclosing_terms_are_generalised_or_removed(any_spark):
    clean_rows = [*NON_PII_ROWS, (4, "a bramble bush")]
    result = sanitise(
        documents(any_spark, [*clean_rows, *PII_ROWS]), policy=RECURRING_DISCLOSURE
    )
    expected = [
        (1, "Write to  b… at [EMAIL] or ask." + " the" * 40 + " b…, brief"),
        (2, " b… said: [EMAIL]"),
        (3, "Only once does Zebedee stand by [EMAIL]"),
    ]
    assert_rows(result.select("doc_id", "sanitised"), [*clean_rows, *expected])
    spans = result.where("doc_id = 2").select("spans.kind", "spans.start", "spans.end")
    assert_rows(spans, [(["email", "generalised", "removed"], [22, 8, 0], [36, 15, 7])])
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_default_policy_redacts_rare_name_mentioned_once(spark):
    docs = documents(spark, [*NON_PII_ROWS, (1, "Write to Hesper at h@example.org")])
    redacted = sanitise(docs).where("text != sanitised").select("sanitised")
    assert_rows(redacted, [("Write to h… at [EMAIL]",)])


def test_all_terms_are_scored_regardless_of_distance_from_identifier(spark):
    docs = documents(
        spark, [(1, (" " * 500).join(["first", "far near a@b.c also far", "z"]))]
    )
    terms = {
        term
        for (term,) in collect_rows(disclosure_risks(docs).select("term"))
        if "…" not in term
    }
    assert terms == {"first", "far", "near", "also", "z"}


def test_redacts_name_that_mostly_occurs_far_from_or_inside_email_address(spark):
    texts_with_name = [
        f"Hesper{' the' * n} hesper@example.org" for n in (0, 50, 60, 70)
    ]
    texts_without_name = [f"ask {'the ' * n}hesper@example.org" for n in range(8)]
    docs = documents(
        spark, [*NON_PII_ROWS, *enumerate(texts_with_name + texts_without_name)]
    )
    expected = [(f"h…{' the' * n} [EMAIL]",) for n in (0, 50, 60, 70)]
    assert_rows(sanitise(docs).where("doc_id < 4").select("sanitised"), expected)


def test_redacted_terms_match_brute_force_pair_counts(spark):
    rng, samples = random.Random(3), []
    for n in range(200):
        owners = rng.sample(range(25), rng.choice([0, 0, 1, 2]))
        terms = {f"w{int(rng.paretovariate(0.6))}" for _ in range(40)} | {
            f"n{o}" for o in owners
        }
        addresses = [
            f"{mailbox}{owner}@example.org" for owner in owners for mailbox in "ab"
        ]
        samples += [(sorted(terms), addresses)] * (1 + (n % 9 == 0))
    doc_freqs = Counter(
        token for terms, addresses in samples for token in terms + addresses
    )
    pair_counts = Counter(pair for sample in samples for pair in product(*sample))

    def discloses(term: str, address: str) -> bool:
        pmi = math.log2(
            pair_counts[term, address]
            * len(samples)
            / (doc_freqs[term] * doc_freqs[address])
        )
        return pmi > DisclosurePolicy.max_share * math.log2(
            len(samples) / doc_freqs[address]
        )

    texts = [(" " * 20).join(terms + addresses) for terms, addresses in samples]
    actual = collect_rows(
        sanitise(documents(spark, list(enumerate(texts)))).select("doc_id", "spans")
    )
    assert len(actual) == len(samples)
    for n, spans in actual:
        redacted_terms = {
            texts[n][span["start"] : span["end"]]
            for span in spans
            if span["kind"] != "email"
        }
        assert redacted_terms == {
            term for term, address in product(*samples[n]) if discloses(term, address)
        }


def test_redacts_all_names_in_long_contact_list(spark):
    contact_list = " ".join(f"w{n}" for n in range(5000)) + "".join(
        f" u{n}@b.c" for n in range(5000)
    )
    docs = documents(
        spark, [*NON_PII_ROWS, (1, contact_list), (2, f"{contact_list} ask")]
    )
    expected = " ".join(["w…"] * 5000 + ["[EMAIL]"] * 5000)
    result = sanitise(docs).where("doc_id < 3").select("sanitised")
    assert_rows(result, [(expected,), (f"{expected} ask",)])


def test_contact_list_with_recurring_entries_materializes_few_rows_per_entry(
    spark, monkeypatch
):
    materialized_dfs = []
    entries = [f"w{n} u{n}@b.c" for n in range(20_000)]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tellsign.llm.pii.materialize", materialize_spy)
    docs = documents(spark, [(-1, " ".join(entries)), *enumerate(entries)])
    expected = [" ".join(["w… [EMAIL]"] * len(entries)), *["w… [EMAIL]"] * len(entries)]
    assert_rows(sanitise(docs).select("sanitised"), list(zip(expected)))
    assert max(df.count() for df in materialized_dfs) < 4 * len(entries)


def test_handles_edge_case_rows_overlapping_spans_and_long_address_list(spark):
    address_list = "".join(f"é user{n}@example.org;" for n in range(3000))
    cases = {
        "\ufeff🙂 +4222222222222\ufeff, a@10.0.0.1.": "\ufeff🙂 [PHONE]\ufeff, [EMAIL].",
        # The term between these addresses is removed because it occurs in almost no other text.
        address_list: " [EMAIL];" * 3000,
    }
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *[(None, text) for text in [*cases, *cases]]]
    )
    docs = with_conflicting_columns(docs).withColumn("spans", F.lit("old"))
    result = sanitise(docs)
    assert result.columns == [*docs.columns, "sanitised"]
    expected = [text or "" for _, text, *_ in EDGE_CASE_ROWS] + list(cases.values()) * 2
    assert_rows(result.select("sanitised"), list(zip(expected)))


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_job_reports_reference_spans_and_none_for_clean_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("sf0.01")}
    findings = collect_rows(jobs.pii_findings(spark, get_sample_data_dir("sf0.01")))
    assert len(findings) == len(texts)
    for doc_id, *counts, digest, spans, _ in findings:
        expected_spans = reference_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert spans.startswith(",".join(expected_spans)) and bool(spans) == bool(
            expected_spans
        )
