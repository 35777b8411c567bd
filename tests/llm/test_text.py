import numpy as np

from lakeshore.llm.text import Words, by_slices


def test_words_know_their_text_and_borders():
    words = Words(["Ab, cd", "", "Éf 12 ß"])
    spelled = ["".join(map(chr, words.chars[s + 1:e])) for s, e in zip(words.starts, words.ends)]
    assert spelled == ["ab", "cd", "éf", "ß"]
    assert words.docs.tolist() == [0, 0, 2, 2]


def test_equal_words_have_equal_hashes_and_ngrams():
    words = Words(["one two", "two one one"])
    one, two = words.hashes()[[0, 1]]
    assert words.hashes().tolist() == [one, two, two, one, one]
    for found in words.ngrams((2, 4), 1000):
        parts = [found[s:e].tolist() for s, e in zip(words.starts, words.ends)]
        assert parts[0] == parts[3] == parts[4] and parts[1] == parts[2]
    # " one " has the two n-grams " one" and "one " of length 4
    assert np.count_nonzero(np.array(parts[0]) < 1000) == 2


def test_slices_cover_every_text_once():
    texts = [None, "a" * 2_000_000, "", "b"] * 3
    lengths = by_slices(texts, lambda part: np.array([len(t) for t in part]))
    assert lengths.tolist() == [len(t or "") for t in texts]
    assert by_slices([], len).tolist() == []
