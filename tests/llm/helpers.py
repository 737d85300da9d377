"""Plain Python results to compare the corpus operators with, and made-up documents with odd rows."""

import collections
import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def made_up_documents(seed=1, n=80):
    """Texts with copies, near copies, shared passages and odd rows; all invented for the tests."""
    rng = random.Random(seed)
    vocabulary = [f"{rng.choice('abcdef')}{i}" for i in range(400)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    rows = []
    for i in range(n):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 5, 60, 200]))]
        if i % 5 == 1 and rows:
            text = (rows[rng.randrange(len(rows))][1] or "x").split()
            for _ in range(rng.choice([0, 0, 1, 3])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary).upper()
        if i % 11 == 3:
            text.insert(len(text) // 2, passage)
        rows.append((i, " ".join(text), rng.choice(["a", "b", "c", None]), "kept?"))
    rows += [(1000, None, "a", None), (1001, "", None, ""), (1002, " \n\t ", "b", None), (1003, "<|x|> #*$ é\n\né\né", "é", None)]
    rows.append((1004, "long " * 30_000, "b", None))
    return rows


SCHEMA = "doc_id long, text string, source string, kept string"


def smallest_reachable(ids, links):
    """For each id the smallest id that links reach."""
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(ids):
        ahead = [start] if start not in found else []
        while ahead:
            at = ahead.pop()
            if at not in found:
                found[at] = start
                ahead += near[at]
    return found
