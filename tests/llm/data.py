"""Invented texts for tests: every language has words of its own syllables."""

import random

SYLLABLES = {"en": "th er on an re he in ed nd ha", "es": "os ción ar el la qu ez ado ll ra", "de": "ch ei en sch un ge ie ß ä st"}
INSULTS = ["idiot", "moron", "scum"]  # made-up toxic texts hold these
SCHEMA = "doc_id bigint, text string, lang string"


def words(rng: random.Random, lang: str, count: int) -> list[str]:
    parts = SYLLABLES[lang].split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def corpus(seed: int, count: int, size: int = 60) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    langs = sorted(SYLLABLES)
    return [(k, " ".join(words(rng, langs[k % 3], rng.randint(size // 2, size))), langs[k % 3]) for k in range(count)]


#: Rows that operators must take without failing: null, empty, blank, without letters, repeated, very long.
ODD = [(9000, None, None), (9001, "", "en"), (9002, " \n ", "en"), (9003, "12 34", None), (9004, "same text", "en"),
       (9005, "same text", "en"), (9006, "long word " * 30_000, "en")]
