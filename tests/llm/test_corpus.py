"""Corpus operators against brute force and exact round trips, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import token_ids
from storeledger.llm.byte_bpe import PATTERN, ByteBpe, decoded, encoded, read_ranks
from storeledger.llm.decontamination import leaked_passages
from storeledger.llm.exact_substrings import without_repeated_strings
from storeledger.llm.fuzzy_lines import without_repeated_lines
from storeledger.llm.grouping import SKETCH_WORDS, groups_by_shared_keys
from storeledger.llm.host_trust import url_verdicts
from storeledger.llm.licences import known_licences, licence_findings
from storeledger.llm.line_labels import quality_verdicts
from storeledger.llm.personal_data import base_spans, personal_spans
from storeledger.llm.quotations import unquoted_conversations
from storeledger.llm.set_join import similarity_groups
from storeledger.operators.components import connected_components

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefgéß") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]
PASSAGE = " ".join(RANDOM.choices(WORDS, k=60))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of made-up texts; columns named like internal ones must not disturb a job."""

    def build(texts):
        rows = [(k, t, "x", k, 1) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, keys string, id long, n int").repartition(3)

    return build


def made_up(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


# made-up texts: NULL, empty, blank, short, repeated, nearly repeated and very long ones
TEXTS = [None, "", " \n\t", "one", "one", PASSAGE, PASSAGE, PASSAGE.replace(" ", "  "), PASSAGE + " more", made_up(30) + "\n" + PASSAGE,
         made_up(20000), "ab " * 500, "a" * 3000, *(made_up(40) for _ in range(20))]


def test_components_join_chains(spark):
    edges = [(k, k + 1) for k in range(30)] + [(50, 40), (40, 45), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(31)} | {40: 40, 45: 40, 50: 40}


def test_repeated_strings_equal_brute_force(documents):
    texts = [(t or "").encode() for t in TEXTS]
    count: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - 199):
            count[t[k : k + 200]] = count.get(t[k : k + 200], 0) + 1
    for row in without_repeated_strings(documents(TEXTS)).collect():
        t, gone = texts[row.doc_id], set()
        for k in range(len(t) - 199):
            if count[t[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(t) if k not in gone)
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(t), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_copies_equal_brute_force(documents):
    sets = []
    for t in TEXTS:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(documents(TEXTS)).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_similar_lines_leave_one(documents):
    line = made_up(30)
    texts = [f"{line}\nfirst own words", f"second own text\n{line} x", None, "", line, "\n\n"]
    rows = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(documents(texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("second own text", 1), 2: (None, 0), 3: ("", 0), 4: ("", 1), 5: ("\n\n", 0)}


def test_lines_that_repeat_themselves_are_similar_at_any_length(documents):
    texts = ["the same phrase " * 40, "the same phrase " * 60]
    assert [r.n_removed for r in without_repeated_lines(documents(texts)).orderBy("doc_id").collect()] == [0, 1]


def test_lines_without_spaces_are_compared_by_their_characters(documents):
    # made-up addresses and texts of one word, each with a copy that has one changed letter
    pairs = []
    for _ in range(60):
        line = "".join(RANDOM.choices("abcdefghijklmnopqrstuvwxyz漢字仮名", k=90))
        pairs.append(f"{line}\n{line[:45]}#{line[46:]}")
    assert sum(r.n_removed for r in without_repeated_lines(documents(pairs)).collect()) >= 58


def test_leaks_survive_replaced_words(spark, documents):
    item = WORDS[:30]
    changed = [w if k % 7 else "other" for k, w in enumerate(item)]
    texts = [None, "", made_up(50), f"{made_up(9)} {' '.join(changed)}", ", ".join(item).replace("a", "A"), " ".join(item[:12])]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_passages(documents(texts), tests).collect()} == {(3, 1), (4, 1)}


def test_leaks_equal_brute_force(spark, documents):
    # made-up items of 1 to 40 words, and texts that hold parts of them with some words replaced
    draw = random.Random(9)
    items = {k: draw.choices(WORDS, k=n) for k, n in enumerate([1, 4, 5, 8, 12, 13, 14, 20, 40])}
    texts = []
    for k in range(60):
        part = list(items[k % len(items)])[draw.choice((0, 0, 1)) :]
        for _ in range(draw.choice((0, 1, 2, 4))):
            part[draw.randrange(len(part))] = "other" if part else ""
        texts.append(f"{made_up(draw.randint(0, 15))} {' '.join(part)}{draw.choice(('', '.', ' and more'))}")
    expected = set()
    for d, text in enumerate(texts):
        w = re.findall(r"[^\W_]+", text.lower())
        for i, t in items.items():
            size = min(len(t), 13)
            if len(t) >= 5 and any(
                sum(a == b for a, b in zip(w[x : x + size], t[y : y + size])) >= (11 if size == 13 else size)
                for x in range(len(w) - size + 1) for y in range(len(t) - size + 1)
            ):
                expected.add((d, i))
    tests = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in leaked_passages(documents(texts), tests).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_trust_reaches_far_hosts_and_equals_the_settled_scores(spark):
    # a made-up chain of hosts, longer than a few rounds reach, with a blocked host at its end
    n = 24
    pages = [(k, f"http://h{k}.example/", f'<a href="http://h{k + 1}.example/">' + (f'<a href="http://h{k // 2}.example/">' if k % 3 == 0 else "")) for k in range(n)]
    rules = spark.createDataFrame([(f"h{n - 1}.example", "/", "block"), ("h0.example", "/", "allow")], "host string, path string, verdict string")
    out = {k: [min(k + 1, n)] + ([k // 2] if k % 3 == 0 and k // 2 != k else []) for k in range(n)}
    links = [(a, b) for a, ends in out.items() for b in ends]
    scores = {}
    for kind, seed, edges in (("trust", 0, links), ("distrust", n - 1, [(b, a) for a, b in links])):
        score = {seed: 1.0}
        for _ in range(400):
            new = {seed: 0.15}
            for a, b in edges:
                new[b] = new.get(b, 0) + 0.85 * score.get(a, 0) / sum(x == a for x, _ in edges)
            score = new
        scores[kind] = score
    for r in url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect():
        trust, distrust = (scores[kind].get(r.page_id, 0) for kind in ("trust", "distrust"))
        assert abs(r.trust - trust) < 0.001 and abs(r.distrust - distrust) < 0.001
        assert r.page_id in (0, n - 1) or r.verdict == ("block" if distrust > trust else "allow")


def test_tokens_equal_the_public_encoder_and_decode_exactly(documents):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks)
    for _ in range(300):
        piece = "".join(RANDOM.choices(["a", "th", "e", "ing", "é", "the"], k=RANDOM.randint(1, 150)))
        assert bpe.encode_piece(piece.encode()) == known.encode_ordinary(piece)
    texts = [*TEXTS, "<|endoftext|> x² ½ 漢字  \x1c '\n\n  end  "]
    for row in decoded(encoded(documents(texts), ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert (row.ids, bytes(row.bytes)) == (known.encode_ordinary(text), text.encode())


def test_pipeline_tokens_decode_to_the_texts(spark, documents):
    texts = ["one two", "é 漢字\n"]
    found = {r.doc_id: r.decoded_sha256 for r in token_ids(spark, documents(texts), "").collect()}
    assert found == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in enumerate(texts)}


def test_line_labels_hold_out(spark, documents):
    good = [made_up(12) + "\n" + made_up(15) for _ in range(60)]
    bad = ["\n".join(" ".join(f"{w}$$$" for w in made_up(9).split()) for _ in range(3)) for _ in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair] + [None, ""]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(60)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_verdicts(documents(texts), labels).collect()}
    assert sum(kept[k] == (k % 2 == 0) for k in range(60, 120)) >= 57
    assert not kept[120] and not kept[121]


def test_personal_data_keeps_exact_spans(documents):
    text = "é mail a.b@mail.example.org, card 4111 1111 1111 1111, call +1 (555) 010-9999, host 10.0.0.255 not 1.2.3.999"  # made up
    assert [(k, text[a:b]) for k, a, b in base_spans(text)] == [
        (0, "a.b@mail.example.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")]
    slow = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(300):
        odd = "".join(RANDOM.choices("ab@@..-%", k=30))
        assert [(a, b) for k, a, b in base_spans(odd) if k == 0] == [m.span() for m in slow.finditer(odd)]
    rows = {r.doc_id: r for r in personal_spans(documents([None, "", text, "plain"])).collect()}
    assert rows[0].spans == rows[1].spans == rows[3].spans == ""
    assert set(rows[2].base.split(",")) <= set(rows[2].spans.split(","))


def test_network_finds_forms_that_the_patterns_miss(documents):
    # made-up addresses and numbers; half of the texts have them in forms that the exact patterns know
    draw = random.Random(3)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    word = lambda: "".join(draw.choices("abcdefghiklmnoprstuw", k=draw.randint(3, 9)))
    texts, hidden = [], {}
    for k in range(600):
        known = k < 400
        mail = f"{word()}.{word()}{'@' if known else ' @ '}{word()}.org"
        call = f"{'+' if known else ''}{digits(2)} {digits(3)} {digits(3)} {digits(4)}"
        span, before = (mail, call)[k % 2], " ".join(word() for _ in range(12)) + f" in {draw.randint(1900, 2030)} {word()} "  # a year right before a number would make it a card's 16 digits
        texts.append(f"{before}{span} {word()} {word()}")
        if not known:
            hidden[k] = (("email", "phone")[k % 2], len(before), len(before) + len(span))
    found = {r.doc_id: r.spans for r in personal_spans(documents(texts)).collect()}
    covers = lambda s, kind, a, b: s[0] == kind and min(int(s[2]), b) - max(int(s[1]), a) >= 0.8 * (b - a)
    for kind in ("email", "phone"):
        cases = [(k, h) for k, h in hidden.items() if h[0] == kind]
        assert sum(any(covers(s.split(":"), *h) for s in found[k].split(",") if s) for k, h in cases) >= 0.7 * len(cases)


def test_licences_ignore_wording_details(spark, documents):
    catalogue = known_licences(spark)
    mit = catalogue.where("licence = 'MIT' and length(text) > 99").first().text
    texts = [None, "", "Copyright 2020 Someone\n" + mit.upper().replace(",", ""), "Text.\nReleased under the MIT licence", "MIT"]
    rows = {(r.doc_id, r.licence, r.whole_text) for r in licence_findings(documents(texts), catalogue).collect()}
    assert rows == {(2, "MIT", True), (3, "MIT", False)}


def test_whole_licences_match_in_usual_copies(spark, documents):
    catalogue = known_licences(spark)
    full = {r.licence: r.text for r in catalogue.orderBy("licence", "text").collect() if len(r.text) > 200}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Apache-2.0", "GPL-3.0", "CC0-1.0"} <= set(full)
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-3-Clause": "BSD 3-Clause License"}
    # made-up holders above the real texts, wrapped at widths that put "copyright" at the start of different lines
    holders = ["Copyright (c) 2020 Some One", "Copyright Some One and others\nAll rights reserved."]
    wrap = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))
    cases = [(n, f"{t}\n\n{h}\n\n{wrap(full[n], w)}\n") for n, t in titles.items() for h in holders for w in range(60, 81)]
    cases += [(n, t) for n, t in full.items()]
    found = {(r.doc_id, r.licence) for r in licence_findings(documents([t for _, t in cases]), catalogue).where("whole_text").collect()}
    assert found == {(k, n) for k, (n, _) in enumerate(cases)}


def test_replies_follow_quotes(spark):
    # made-up messages
    rows = [(1, 0, "a", "Hello all"), (1, 1, "b", "Another topic"), (1, 2, "c", "> hello  ALL\nHi"), (1, 3, "d", ">> Hello all\n> Hi\nBye"), (1, 4, "e", None)]
    found = unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.thread, r.depth, r.text) for r in found} == {
        0: (None, 0, 0, "Hello all"), 1: (None, 1, 0, "Another topic"), 2: (0, 0, 1, "Hi"), 3: (2, 0, 2, "Bye"), 4: (None, 4, 0, None)}


def test_messages_that_share_a_turn_or_lack_one_stay(spark):
    # made-up messages
    rows = [(1, 0, "a", "First"), (1, 0, "b", "Second"), (1, 0, "b", "Second"), (1, 0, "b", None), (1, 1, "a", "> Second\nReply"),
            (None, 0, "a", "Lost"), (1, None, "a", "> First\nNo turn")]
    found = unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by_text = {r.text: r for r in found}
    assert len(found) == 6 and set(by_text) == {"First", "Second", None, "Reply", "Lost", "No turn"}
    assert len({r.id for r in found}) == 6
    assert (by_text["Reply"].reply_to, by_text["Reply"].reply_to_id, by_text["Reply"].thread_id) == (0, by_text["Second"].id, by_text["Second"].id)
    assert all((r.reply_to_id, r.thread_id, r.depth) == (None, r.id, 0) for r in found if r.text != "Reply")


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://{}/">'.format
    pages = [(1, "http://bad.example/x", ""), (2, "http://Near.example/", link("bad.example")), (3, "http://good.example/", link("friend.example")),
             (4, "http://friend.example/?q", None), (5, None, None), (6, "no host", "")]
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("good.example", "/", "allow")], "host string, path string, verdict string")
    found = url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in found} == {
        1: ("bad.example", "bad.example/", "block"), 2: ("near.example", None, "block"), 3: ("good.example", "good.example/", "allow"),
        4: ("friend.example", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_empty_tables(spark, documents):
    empty = documents([("x")]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tests = spark.createDataFrame([], "item_id long, text string")
    for result in (without_repeated_strings(empty), similarity_groups(empty), without_repeated_lines(empty), leaked_passages(empty, tests),
                   quality_verdicts(empty, labels), personal_spans(empty), licence_findings(empty, known_licences(spark))):
        assert result.count() == 0


def test_similar_lines_equal_a_comparison_of_all_lines(documents):
    # made-up lines with a few changed letters, some of them in chains of copies
    draw, texts = random.Random(11), []
    for _ in range(40):
        line, copies = " ".join(draw.choices(WORDS, k=draw.randint(3, 25))), []
        for _ in range(draw.randint(1, 6)):
            copies.append(line)
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice("xyz ") + line[at + draw.randint(0, 2) :]
        texts.append("\n".join(copies[::2]))
        texts.append("\n".join(copies[1::2]) or None)
    lines = sorted({line for t in texts if t for line in t.split("\n") if line.strip()})
    sets = [{(line + "    ")[k : k + 5] for k in range(len(line))} for line in lines]
    group = list(range(len(lines)))
    for _ in range(8):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    seen, kept = set(), {}
    for k, t in enumerate(texts):
        kept[k] = []
        for line in (t or "").split("\n"):
            g = group[lines.index(line)] if line.strip() else None
            if g is None or g not in seen:
                kept[k].append(line)
            seen.add(g)
    found = {r.doc_id: r.text for r in without_repeated_lines(documents(texts)).collect()}
    assert sum(found[k] == (None if texts[k] is None else "\n".join(kept[k])) for k in kept) >= len(texts) - 2  # a band may miss a pair


def test_keys_are_shuffled_once_to_find_the_shared_ones(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, 5, 10), (2, 5, 10), (2, 5, 11), (3, 5, 11), (4, 5, 12), (5, 0, 13), (6, 0, 13)]
    keyed = spark.createDataFrame(rows, "id long, n long, key long").mapInArrow(counted, "id long, n long, key long")
    bits = lambda ids: ids.select("id", F.array(*[F.lit(0).cast("long")] * SKETCH_WORDS).alias("bits"))
    groups = groups_by_shared_keys(keyed, 80, lambda pairs: pairs, bits)
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (2, 1), (3, 1)]
    assert read.value == len(rows)
