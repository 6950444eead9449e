"""Personal data on small made-up rows: patterns against plain regular expressions, and what the field adds."""

import hashlib
import random
import re

import pytest

from errata.llm import personal_data, queries

#: Made-up data in forms that no pattern covers.
DISGUISED = [("email", "jo.doe7(at)mail.example.org"), ("phone", "(743) 555-0124"), ("phone", "743-555-0124"),
             ("card", "4381893557741608")]
PLAIN = "On 2024-05-17 at 10:30 we sold 1234567 items for 12.50 under version 4.0, see page 17 of b2b."


@pytest.fixture(scope="module")
def field():
    return personal_data.fit([])


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The rules stated with one regular expression a kind."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def checked(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and checked(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    found = [(kind, *m.span()) for kind, (rule, fits) in rules.items() for m in re.finditer(rule, text) if fits(m)]
    return sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


def random_texts(n: int) -> list[str]:
    draw = random.Random(3)
    parts = ["1", "2", "25", "+", "@", ".", "-", " ", "a", "_", "(", ")", "b.c", "4111111111111111", "é", "😀"]
    return ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(n)]


def test_patterns_follow_their_rules():
    for text in random_texts(20_000):
        assert personal_data.known_spans(text) == plain_spans(text)


def test_disguised_data_is_found_and_plain_numbers_are_not(field):
    for kind, value in DISGUISED:
        assert field.scan(f"ask {value}, please") == [(f"likely_{kind}", 4, 4 + len(value))]
    assert field.scan(PLAIN) == []


def test_a_clear_mention_carries_over_to_a_doubtful_one(field):
    clear, doubtful = "+1 (743) 555-0124", "5550124"
    assert field.scan(f"call {doubtful}") == []
    text = f"call {clear} " + "and so on " * 500 + doubtful
    assert [(k, text[a:b]) for k, a, b in field.scan(text)] == [("phone", clear), ("likely_phone", doubtful)]


def test_held_out_disguises_are_found(field):
    draw, right, wrong, total = random.Random(11), 0, 0, 0
    for _ in range(300):
        kind = draw.choice(personal_data.KINDS)
        value = personal_data._number(draw, draw.choice(personal_data.EXAMPLES[kind]))
        text = f"{PLAIN} ask {personal_data.disguise(kind, value, draw)} now"
        found = field.scan(text)
        total += 1
        right += any(k.endswith(kind) and a > len(PLAIN) for k, a, _ in found)
        wrong += any(a < len(PLAIN) for _, a, _ in found)
    assert right / total > 0.9 and wrong / total < 0.02


def test_digests_over_stored_documents(spark, tmp_path):
    texts = [*random_texts(200), None, "", PLAIN, "mail a@b.example and a@b.example", "9" * 50_000, "@" * 50_000, "1." * 20_000]
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, found string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in want) for kind in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(row.spans.split(","))


def test_odd_rows(spark, odd, field):
    found = personal_data.find_personal_data(odd, field)
    assert found.count() == odd.count() and found.where("size(found) > 0").isEmpty()
    assert personal_data.find_personal_data(odd.limit(0), field).isEmpty()
    assert personal_data.train_field(odd.limit(0)).scan(PLAIN) == []
