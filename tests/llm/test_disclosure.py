"""Personal data against plain Python, and the terms that disclose it. All names and numbers are made up for the test."""

import re

from pyspark.sql import functions as F

from contrail.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "nothing here", "a@b.c_d@e.f.g x@y @ z@ @q.r", "é\U0001f600 1.2.3.4.5 and 300.1.1.1 001.002.3.04 1.2.3",
    "card 4111 1111 1111 1111, no 4111 1111 1111 1112, 4111-1111-1111-1111 4111  1111", "+1 (743) 555-3824 éeux +12 +1234567890123456 +44 20 7946 0958",
    "0" * 40 + " 1" * 30_000, "x" * 10_000 + "@", "+1 " + "(" * 50_000, "1.1.1.1,2.2.2.2\n+1 555 000 1111@a.b me@host.example+1 555 000 2222",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            found += [(match.start(), place, f"{kind}:{match.start()}:{match.end()}")] * fits[kind]
    return ",".join(span for _, _, span in sorted(found))


def test_entities_are_those_of_plain_patterns(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, "other@text.example"), (None, "null@id.example")]
    found = disclosure.personal_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r.doc_id), r.base_spans) for r in found) == sorted((str(i), base_spans(text)) for i, text in rows)
    assert all(r.n_email == r.base_spans.count("email:") and r.n_card == r.base_spans.count("card:") for r in found)


def test_terms_that_give_an_entity_away(spark):
    # Zanthe and 8841 occur with one address only, "call" and "Monday" all over the corpus
    texts = ["call Zanthe on Monday at zan@mail.example room 8841"] * 3 + [f"call them on Monday, {w}" for w in ("Ana said", "Bo wrote 7", "we agreed")] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.personal_spans(docs).join(docs, "doc_id").withColumn("clean", disclosure.sanitised_text(F.col("text"), F.col("found")))
    clean = {row.doc_id: row.clean for row in found.collect()}
    assert clean[0] == clean[1] == "call [name] on Monday [word] [email] [word] [number]"
    assert all(clean[i] == texts[i] for i in range(3, len(texts)))


def test_no_rows(spark):
    assert disclosure.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
