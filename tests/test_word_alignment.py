"""Word translations against a plain Model 1 on the same rows."""

import re
from collections import defaultdict

import pytest

from errata.operators.word_alignment import ROUNDS, learn_translations, untranslated_words
from errata.plans.stages import StageStore
from errata.plans.training import LogBuild, find_untranslated_words
from errata.session import work_dir

# Made-up sentence pairs.
PAIRS = [("The red house", "Das rote Haus"), ("the house", "das Haus"), ("A red car!", "Ein rotes Auto"), ("the car", "das Auto"),
         ("the car", "das Auto"), ("No car, no house", "Kein Auto, kein Haus"), (None, "leer"), ("...", "Haus"), ("2 cars", "2 Autos")]


def split(text) -> list[str]:
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def model_1(pairs) -> dict:
    chance = defaultdict(lambda: 1.0)
    rows = [([*split(s), ""], split(t)) for s, t in pairs if split(s) and split(t)]
    for _ in range(ROUNDS):
        count, total = defaultdict(float), defaultdict(float)
        for source, target in rows:
            for g in target:
                whole = sum(chance[e, g] for e in source)
                for e in source:
                    count[e, g] += chance[e, g] / whole
                    total[e] += chance[e, g] / whole
        chance = {(e, g): n / total[e] for (e, g), n in count.items()}
    return chance


def test_chances_and_lost_words(spark):
    store = StageStore(spark, work_dir(spark, "test-alignment"))
    chances = learn_translations(spark.createDataFrame(PAIRS, "src_en string, mt_de string"), store)
    want = model_1(PAIRS)
    assert {(r.source, r.target): r.chance for r in chances.collect()} == pytest.approx(want)
    injected = spark.createDataFrame([
        ("1", "The red car", "Das rote Auto", "Das rote Haus"), ("1", "The red car", "Das rote Auto", "auto ROTE das"),
        ("2", "The house", "Das Haus", " "), (None, "house", "Haus", "-")], "rid string, src_en string, mt_de string, mt_de_injected string")
    rows = untranslated_words(injected, chances, store).collect()
    assert sorted((r.mt_de_injected, r.lost_words) for r in rows) == [("-", ["house"]), ("Das rote Haus", ["car"]), ("auto ROTE das", [])]


def test_stored_rows_lose_the_words_of_model_1(spark, data_root):
    data_dir = f"{data_root}/odd"
    build = LogBuild(spark, data_dir, materialize=False)
    chance = model_1([(r.src_en, r.mt_de) for r in build.clean.collect()])
    renders, unsure = defaultdict(set), set()
    for (e, g), p in chance.items():
        if p >= 0.3:
            renders[e].add(g)
        if abs(p - 0.3) < 1e-6:
            unsure.add(e)
    want = []
    for r in build.repaired.collect():
        if r.src_en is not None and r.mt_de is not None and r.mt_de_injected.strip():
            before, after = set(split(r.mt_de)), set(split(r.mt_de_injected))
            want.append((r.rid or "", r.mt_de_injected, sorted(
                {e for e in split(r.src_en) if renders[e] & before and not renders[e] & after} - unsure)))
    got = [(r.rid or "", r.mt_de_injected, [w for w in r.lost_words if w not in unsure]) for r in find_untranslated_words(spark, data_dir).collect()]
    assert sorted(got) == sorted(want) and any(w for _, _, w in want)
