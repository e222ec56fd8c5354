"""Small made-up tables for the tests of the corpus operators."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "tion ing er re th an ou st ble ent ha el mo ra".split()


def words(n, seed):
    r = random.Random(seed)
    return ["".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(n)]


def texts():
    """Texts with exact and near copies, shared passages, repeats inside, and odd ones."""
    r = random.Random(3)
    plain = [" ".join(words(n, n)) for n in (1, 3, 5, 30, 60, 120, 400)]
    passage = " ".join(words(60, 99))
    found = [*plain, *plain[2:], None, "", " \t\n ", "é" * 40 + passage, "x" * 5000, "ab" * 900, "ab" * 700]
    for seed in range(30):
        own = words(r.randint(40, 150), 1000 + seed)
        found.append(" ".join(own) + (" " + passage if seed % 3 == 0 else "") + " " + " ".join(words(20, 2000 + seed)))
    for base in (plain[5], plain[6], found[-1]):
        for edits in (1, 2, 3, 5, 8, 13):
            edited = base.split(" ")
            for _ in range(edits):
                edited[r.randrange(len(edited))] = "changed" + str(r.random())
            found.append(" ".join(edited))
    return found


def documents(spark, some_texts=None, first=0):
    rows = [(first + i, t, "en", "s", 7) for i, t in enumerate(texts() if some_texts is None else some_texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
