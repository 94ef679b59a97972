"""Packing, token alignment and conversation repair against exhaustive versions. All texts are made up."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tollgate.llm import alignment, packing, token_files, turns

SCHEMA = "doc_id long, text string, length string, groups string"
ODD = [
    None, "", " ", "  ", "a", "a ", " a\n b", "\0 x  y", "wordword" * 300, "ß中文 😀 é", "<|endoftext|> it's 12 </s>", "tab\t x \r\n",
    "▁under", "ends in two  ", "　wide   spaces", "1,2|3;4",
]


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij.") for _ in range(r.randint(1, 9))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA)


def fewest(lengths: list[int], capacity: int) -> int:
    best = len(lengths)

    def put(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(room)
            put(i + 1, (*rooms[:at], room - lengths[i], *rooms[at + 1 :]))
        put(i + 1, (*rooms, capacity - lengths[i]))

    put(0, ())
    return best


def test_plans_need_the_fewest_sequences():
    r = random.Random(3)
    for _ in range(300):
        capacity = r.choice([20, 50, 100])
        lengths = sorted((r.randint(1, r.choice([capacity, capacity // 2, capacity // 3])) for _ in range(r.randint(0, 10))), reverse=True)
        plan = packing.plan(dict(Counter(lengths)), capacity)
        assert all(sum(filling) <= capacity for filling, _ in plan)
        assert sorted(x for filling, n in plan for x in filling * n) == sorted(lengths)
        assert sum(n for _, n in plan) == fewest(lengths, capacity)


def test_a_plan_takes_no_longer_for_more_documents():
    counts = {length: 10**9 + length for length in range(1, 2049, 3)}
    plan = packing.plan(counts)
    total = sum(length * n for length, n in counts.items())
    assert len(plan) < 10_000 and sum(n for _, n in plan) <= 1.001 * total / 2048


def test_packed_sequences_hold_every_document_whole(spark, tmp_path):
    from tokenizers import Tokenizer

    path, out = vocabulary("byte_bpe_50k.json"), str(tmp_path / "pieces")
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    texts = [*ODD, *[prose(3 + i % 60, i) for i in range(150)], prose(900, 7), prose(900, 7)]
    docs = table(spark, texts)
    docs = docs.unionByName(docs.filter("doc_id < 3")).unionByName(docs.filter("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    packing.write_pieces(docs.repartition(5), out, token_files.read_tokenizer(path), capacity=256)
    packed = packing.pack(packing.read_pieces(spark, out), capacity=256)
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    pieces, total = defaultdict(list), 0
    for r in rows:
        assert whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        pieces[r.doc_id].append(r)
        total += r.length
    for doc_id, found in pieces.items():
        want = [*public.encode(texts[5 if doc_id is None else doc_id] or "", add_special_tokens=False).ids, 0]
        for r in found:
            assert r.ids == want[r.start : r.start + r.length] and (r.piece == 0 or r.length == 256)
        assert sum(r.length for r in found) == len(want) * (2 if doc_id is not None and doc_id < 3 else 1)
    assert sum(map(len, whole.values())) == total and len(whole) <= -(-total // 256) + 1


def aligned_by_hand(texts, tokenizer, model):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer), sentencepiece.SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    alphabet = {}  # characters of the byte-level alphabet, by what single bytes decode to
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    alphabet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    out, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := second.id_to_piece(i)) else p.replace("▁", " ").encode() for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(((0, 0, 0), [], ""))
            continue
        a_ends, b_ends = ([0, *itertools.accumulate(map(len, x))] for x in (a_bytes, b_bytes))
        links, j = [], 0
        for i in range(len(a)):
            while b_ends[j + 1] <= a_ends[i]:
                j += 1
            links += [(a[i], b[k]) for k in itertools.takewhile(lambda k: b_ends[k] < a_ends[i + 1], range(j, len(b)))]
        common = sorted(set(a_ends) & set(b_ends))
        groups = [
            ",".join(str(i) for i, e in zip(a, a_ends[1:], strict=True) if low < e <= high) + "|"
            + ",".join(str(i) for i, e in zip(b, b_ends[1:], strict=True) if low < e <= high)
            for low, high in itertools.pairwise(common)
        ]
        counts.update(set(links))
        out.append(((len(a), len(b), len(groups)), links, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(*n, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), groups) for n, links, groups in out]


@pytest.mark.parametrize("size", [1 << 16, 40])
def test_alignment_equals_a_plain_version(spark, size):
    tokenizer, model = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    texts = [*ODD, *[prose(2 + 7 * i % 90, i % 30) + "\n\n  é" for i in range(60)], "noéspace" * 40]
    with open(model, "rb") as f:
        found = alignment.align(table(spark, texts), token_files.read_tokenizer(tokenizer), f.read(), size)
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == aligned_by_hand(texts, tokenizer, model)


def test_fragments_join_in_any_order():
    r = random.Random(4)
    for _ in range(200):
        n = r.randint(2, 60)
        a, b = ([(e, r.randint(0, 9)) for e in sorted({*r.sample(range(1, n), r.randint(0, n - 1)), n})] for _ in range(2))
        cuts = [0, *sorted(r.sample(range(1, n), r.randint(0, min(4, n - 1)))), n]
        parts = [alignment.fragment(*([t for t in x if low < t[0] <= high] for x in (a, b))) for low, high in itertools.pairwise(cuts)]
        while len(parts) > 1:
            i = r.randrange(len(parts) - 1)
            parts[i : i + 2] = [alignment.joined(parts[i], parts[i + 1])]
        assert parts[0] == alignment.fragment(a, b)


def cheapest_edits(rows):
    """Try all edits: the least cost, then the ASCII-least initials, and the repaired turns."""
    seen, faults = set(), []
    for role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    stack = [(0, 0, "", ())]
    while stack:
        at, cost, audit, out = stack.pop()
        if (best and cost > best[0]) or not re.fullmatch("s?(ua)*u?", "".join(r[:1] or "?" for r, _ in out)):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if len(audit) < len(rows) + 2:
            stack += [(at, cost + 5, audit + "I", (*out, (role, ""))) for role in ("user", "assistant")]
        if at < len(rows):
            (role, text), late = rows[at], 5 * (faults[at] == "truncated")
            stack.append((at + 1, cost + 2, audit + "D", out))
            if faults[at] not in ("blank", "duplicate"):
                stack.append((at + 1, cost + late, audit + "K", (*out, (role, text))))
                stack += [(at + 1, cost + late + 1, audit + "R", (*out, (new, text))) for new in ("user", "assistant")]
    return faults, best


def test_repairs_are_the_cheapest(spark):
    r = random.Random(6)
    conversations, rows = {}, []
    for c in range(400):
        own = [(r.choice(["user", "assistant", "system", "tool", ""]), r.choice(["Hi.", "Why?", "so", " ", "Yes! ", str(r.random()) + "."])) for _ in range(r.randint(1, 6))]
        conversations[c] = own
        rows += [(c, 3 * i if i else None, role, text, "x") for i, (role, text) in enumerate(own)]
    r.shuffle(rows)
    found = turns.outline(turns.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")))
    got = {x.conv_id: x for x in found.collect()}
    assert len(got) == len(conversations)
    for c, own in conversations.items():
        faults, (cost, audit, out) = cheapest_edits(own)
        x = got[c]
        assert (x.cost, x.audit) == (cost, audit), own
        assert x.repaired_sha256 == sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert [x.blank, x.duplicate, x.truncated] == [faults.count(f) for f in turns.FAULTS]
        assert x.gaps == max(0, 3 * (len(own) - 1) - 3 + 1 - (len(own) - 1)) if len(own) > 1 else x.gaps == 0


def test_long_conversations_settle_early():
    r, repair, held = random.Random(8), turns.Repair(), 0
    n = 0
    for i in range(20_000):
        fault = r.choice([None, None, None, "blank", "truncated"])
        n += len(list(repair.add(turns.Turn(i, r.choice(["user", "assistant", "system"]), "x", fault))))
        held = max(held, max(step.depth for _, step in repair.ends.values()) - repair.root.depth)
    n += len(list(repair.finish()))
    assert held < 1000 and n >= 20_000


def test_empty_tables(spark, tmp_path):
    tokenizer = token_files.read_tokenizer(vocabulary("byte_bpe_50k.json"))
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        assert alignment.align(table(spark, []), tokenizer, f.read()).count() == 0
    packing.write_pieces(table(spark, []), str(tmp_path / "none"), tokenizer)
    assert packing.pack(packing.read_pieces(spark, str(tmp_path / "none"))).count() == 0
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.outline(turns.repair(none)).count() == 0
