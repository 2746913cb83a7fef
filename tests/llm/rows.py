"""Small invented documents for the tests of this package, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = ("the of and to river mountain garden window letter market morning winter "
         "silver copper simple narrow distant quiet lantern harbour carpet bottle "
         "forest ladder needle orange pepper saddle timber velvet walnut yellow").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(n: int = 60, seed: int = 3) -> list[tuple]:
    """Rows with copies, near copies, repeated lines, odd white space, an empty
    text, a null text, null columns and one long text. All made up."""
    rng = random.Random(seed)
    texts: list[str | None] = [sentence(rng, rng.randint(5, 120)) for _ in range(n)]
    base = sentence(rng, 100)
    texts += [base, base, base, base + " tail", "start " + base, base.upper()]
    texts += [None, "", " \t\n ", "word", "a b c d", "ß", "\x0b\x0cé\r\n ü  x"]
    texts += ["\n".join([sentence(rng, 12)] * 5), " ".join([sentence(rng, 9)] * 4)]
    texts += ["#" * 30 + " $ % & | < >", sentence(rng, 6000)]
    rows = []
    for i, text in enumerate(texts):
        source = None if i % 11 == 10 else ("hot" if i % 3 else f"s{i % 4}")
        rows.append((i * 3, text, None if i % 7 == 6 else "en", source,
                     None if text is None else len(text)))
    return rows
