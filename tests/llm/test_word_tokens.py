"""Token ids of words against the tokenizer's own."""

import random

from tokenizers import Tokenizer

from cartlake.llm.storage import tokenizer_file
from cartlake.llm.vector_packing import WordTokenizer, letter_encoding


def test_words_of_letters_have_the_tokenizers_ids():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    plain = Tokenizer.from_str(model)
    # Made-up words: every one of up to two letters, then joined parts of the vocabulary and random letters.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rng = random.Random(3)
    parts = sorted(p for t in plain.get_vocab() if (p := t.removesuffix("</w>")).isascii() and p.isalpha())
    words = [*letters, *(a + b for a in letters for b in letters), *("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(20_000)),
             *("".join(rng.choices(letters, k=rng.randint(3, 30))) for _ in range(5000)), "Über", "naïve", "HELLO", "end.", "it's"]
    encoding = letter_encoding(model)
    assert encoding.encode_ordinary("hellOworlD") == plain.encode("hello world", add_special_tokens=False).ids
    texts = [" ".join(words[at:at + 50]) for at in range(0, len(words), 50)]
    for text, ids in zip(texts, WordTokenizer(model).encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text
