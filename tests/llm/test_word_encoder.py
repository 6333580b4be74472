"""Word by word, texts get the very ids that the tokenizer gives them as a whole."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from crease.llm.token_files import WordEncoder

# made-up texts: letters whose case or composition is special, between all kinds of punctuation
LETTERS = "aAbzZ'sStdmlvre09.,!?$%<|>-_\"()ÄäẞñÉéŒœİıŞşΣσςЖжªºŉǅÅ̈क़ⅷ漢𐐀ﬁȺɐ  \t\n "


def test_ids_equal_those_of_whole_texts():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as f:
        rules = f.read()
    draw = random.Random(4)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 30))) for _ in range(10_000)]
    texts += [f"{chr(i)}a{chr(i)}." for i in range(1, 0x1000)] + ["SEÇİMİ, İKİ.", "Stop!!! (now)", "it's, don't.'"]
    whole = Tokenizer.from_str(rules)
    assert [x.tolist() for x in WordEncoder(rules).encode(texts)] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]
