"""Lines shared by many documents against a count over all of them."""

import random
from collections import Counter

from accesslens.llm.line_dedup import LineRuns, drop_common_lines
from accesslens.workspace import fresh_dir

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, least):
    held = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    for text in texts:
        lines = (text or "").split("\n")
        stay = [line for line in lines if not key(line) or held[key(line)] < least]
        yield "\n".join(stay), len(lines), len(lines) - len(stay)


def made_up_texts():
    pick = random.Random(2)
    shared = [f"Shared line {i}" for i in range(30)] + ["ÉTÉ", "été", "", " \t", "menu"]
    texts = [None, "", "\n", "menu", " menu", " MENU \r\nmenu\n\nx"]
    for number in range(300):
        lines = [pick.choice([str.upper, str.lower, str])(pick.choice(shared)) for _ in range(pick.randrange(5))]
        texts.append("\n".join([*lines, f"own {number}", pick.choice([" menu", "Menu\t", "end"])]))
    return texts + ["one copy\nmenu"] * 400 + ["\n".join(f"long {i}" for i in range(50_000))]


def test_equals_count_over_all_documents(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "copies int, text string")
    got = {r.copies: tuple(r.kept) for r in drop_common_lines(frame).collect()}
    assert got == dict(enumerate(expected(texts, 10)))
    few = drop_common_lines(frame, least_documents=2, batches=3)
    assert {r.copies: tuple(r.kept) for r in few.collect()} == dict(enumerate(expected(texts, 2)))


def test_runs_go_on_with_later_documents(spark):
    folder = fresh_dir(spark, "line-runs")
    counts = Counter()
    pick = random.Random(4)
    for _ in range(9):
        # A stored state is opened anew for each batch.
        batch = [(bytes([pick.randrange(40)]), pick.choice([1, 1, 3])) for _ in range(30)]
        LineRuns(spark, folder).add(spark.createDataFrame(batch, "line binary, documents bigint"))
        for line, documents in batch:
            counts[line] += documents
    runs = LineRuns(spark, folder)
    assert {bytes(r.line) for r in runs.common().collect()} == {line for line, n in counts.items() if n >= 10}
    assert [len(level) for level in runs.levels] == [1, 2]


def test_empty_table(documents):
    assert drop_common_lines(documents([])).count() == 0
