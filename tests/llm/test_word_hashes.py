import random
from itertools import pairwise

from xxhash import xxh3_64_intdigest

from flowsieve.llm.text import split_words
from flowsieve.llm.word_hashes import hash_words


def test_word_hashes_match_xxh3_for_all_lengths():
    # Synthetic test data: random byte strings.
    rng = random.Random(1)
    texts = [rng.randbytes(size) for size in range(40) for _ in range(50)]
    texts += [b"", b" \t\r\n", "Été 🙂\vEND\f".encode(), b"a"]
    hashes, offsets = hash_words(texts)

    assert [hashes[start:end].tolist() for start, end in pairwise(offsets)] == [
        list(map(xxh3_64_intdigest, split_words(text))) for text in texts
    ]


def test_empty_texts_have_no_words():
    assert [array.tolist() for array in hash_words([b"", b" "])] == [[], [0, 0, 0]]
