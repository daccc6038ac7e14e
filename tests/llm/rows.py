"""Small document rows with awkward cases; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, kept string, _key bigint"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(2, 7))) for _ in range(words))


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def document_rows() -> list[tuple]:
    """Nulls, empty and blank texts, copies, near copies, a shared passage, repetition and a very long text."""
    base, shared = sentence(1, 120), sentence(2, 90)
    texts = {
        1: base, 2: base, 3: edited(base, 50), 4: edited(base, 20, 90), 5: edited(base, *range(0, 120, 3)),
        6: None, 7: "", 8: " \t\n", 9: "two words", 10: "two words", 11: "one two three",
        12: f"{sentence(3, 40)} {shared} {sentence(4, 30)}", 13: f"{sentence(5, 70)} {shared}", 14: shared.upper(),
        15: "again and again it is said " * 60, 16: sentence(6, 20_000), 17: "\x00é́ 日本 😀 x\r\n" * 30,
        18: f"line one 17\n{sentence(7, 30)}\nline one 18\n\nline one 17",
        19: "a@b.co+x@y.z.w 1.2.3.4.5.6.7.8 999.1.1.1 +1 (017) 555-7713 or 4111 1111 1111 1111 or 4111111111111112",
        20: f"mail me: jo.smith%x@mail.example.com, {'9' * 50} +12 3-",
    }
    return [(i, t, None, "no", -i) for i, t in texts.items()]
