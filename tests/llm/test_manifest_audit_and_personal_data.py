"""Hash trees, filter orders and personal data against plain versions. All texts, numbers and addresses are made up."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from homeledger.llm import filter_audit, merkle, personal_data

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree int, place string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """(root, siblings of each node from the bottom up as (before, after))."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, way in enumerate(ways):
            run, slot = runs[at[i] // 16], at[i] % 16
            way.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[i] //= 16
        nodes = [_sha("".join(run)) for run in runs]
    return nodes[0], ways


def _manifest(rows, tampered):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, found = [], Counter()
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_tree([_leaf(r) for r in own])))
    root, tops = _tree([t[1] for t in trees])
    for (own, subroot, ways), top in zip(trees, tops):
        for row, way in zip(own, ways):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), row[4]) if row[4] is not None else None
            node = _leaf((*row[:4], lower)) if tampered(row[0]) else _leaf(row)
            for before, after in way + top:
                node = _sha(before + node + after)
            found[row[0], _leaf(row), subroot, root, _sha("".join(b + a for b, a in way + top)), node, node == root] += 1
    return found


def test_manifest_equals_plain_trees(spark):
    r = random.Random(4)
    text = lambda: r.choice([None, "", "Été A", "abc", "Zwölf Wörter"]) if r.random() < 0.3 else f"Text {r.random()}"
    rows = [(r.randrange(-(2**63), 2**63), "wide", None, 3, text()) for _ in range(90)]
    rows += [(i * 3, "hot é", "en", i, text()) for i in range(5000)]
    rows += [(i, f"s{i:03d}", "de", 1, text()) for i in range(300)] + [(7, None, None, None, None), (1, "", "x", 0, "A"), (16, "Z", "x", 0, "A")]
    rows += [(30, "hot é", "en", i, "Same id") for i in range(40)] + [(None, "hot é", "en", i % 3, "No id") for i in range(20)]
    rows += [(60, "hot é", "en", 20, "Twice")] * 600
    tampered = lambda i: i is not None and i % 5 == 0
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS).repartition(5)
    got = merkle.merkle_manifest(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    assert Counter(tuple(row) for row in got.collect()) == _manifest(rows, tampered)


def test_manifest_of_one_document_and_of_none(spark):
    docs = spark.createDataFrame([(3, "a", "en", 1, "B", 1, "x")], DOCS)
    (row,) = merkle.merkle_manifest(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _leaf((3, "a", "en", 1, "B"))
    assert row["proof_sha256"] == _sha("") and row["verified"]
    assert merkle.merkle_manifest(docs.limit(0)).count() == 0


WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(text):
    words = WORDS.findall(text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def test_filter_orders_equal_applying_each(spark):
    r = random.Random(5)
    pool = []
    for _ in range(60):
        words = [r.choice("abcdefghij") + str(r.randrange(r.choice([20, 10_000]))) for _ in range(r.choice([0, 3, 99, 100, 101, 300]))]
        if r.random() < 0.4:
            words = [w.upper() + "XY" for w in words]
        pool.append(r.choice([" ", "\n", " \x0b "]).join(words) + r.choice(["", "", " ", "%"]))
    pool += [None, "", "\t ", "É ß"]
    rows = [(i if r.random() < 0.95 else None, r.choice(pool), r.choice(["en", "de", None, ""])) for i in range(500)]
    rows += [rows[3]] * 3
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 500, 2)}
    first = {}
    for i, text, _ in rows:
        first.setdefault(text or "", set()).add((i is None, i or 0))
    expected = {}
    for part in {p or "" for *_, p in rows}:
        documents = []
        for i, text, own in rows:
            if (own or "") == part:
                copy = (i is None, i or 0) > min(first[text or ""])
                documents.append((_fails(text or "") | {"E": copy}, *[x == 1 for x in labels.get(i, (0, 0))]))
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                failing = [d for d in documents if d[0][name]]
                alone = sum(sum(d[0].values()) == 1 for d in failing)
                total[name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), len(failing) - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    docs = spark.createDataFrame([(*row, 9, "x") for row in rows], "doc_id long, text string, lang string, mask int, part string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filter_orders(filter_audit.count_failures(docs, marks)).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in got} == expected and len(got) == len(expected)
    assert filter_audit.audit_filter_orders(filter_audit.count_failures(docs.limit(0), marks)).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(number) <= 19 and _luhn(number)):
                continue
            if kind == "phone" and not 8 <= len(number) <= 15:
                continue
            found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def test_base_spans_equal_the_plain_patterns(spark):
    r = random.Random(6)
    card = "4556 7375 8689 9855"
    pieces = ["1", "22", "255", "0256", "000", "300", ".", ".", " ", "-", "+", "(", ")", "a", "é😀", "b.c", "@", "@x.de", "_", "%", card, "4556737586899855", "+49 171 555-0199", "\n"]
    texts = ["".join(r.choice(pieces) for _ in range(r.randint(1, 40))) for _ in range(4000)]
    texts += [None, ""]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, email int, spans string").repartition(8)
    report = personal_data.personal_data_report(personal_data.find_personal_data(docs)).collect()
    assert len(report) == len(texts)
    for row in report:
        plain = _plain_spans(texts[row["doc_id"]] or "")
        own = [s for s in row["spans"].split(",") if s and s.split(":")[0] in PATTERNS]
        assert own == plain and row["base_sha256"] == _sha(",".join(plain))
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in plain) for k in PATTERNS]


def test_very_long_texts_are_read_whole(spark):
    texts = ["a@b" + ".c" * 50_000, "1" * 300_000, "a" * 300_000 + "@", "+1" + " (" * 100_000, "é 10.0.0.1, " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: [("email", 0, 100_003)], 1: [], 2: [], 3: [], 4: [("ip", 12 * i + 2, 12 * i + 10) for i in range(20_000)]}


def test_checksums_and_context_decide_on_added_kinds(spark):
    texts = [
        "Konto DE89 3704 0044 0532 0130 00 und GB29NWBK60161331926819.",
        "not valid: DE88 3704 0044 0532 0130 00",
        "Call me: 0171 555 0199 or (555) 555-0123, thanks",
        "order 0171 555 0199 was shipped",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {
        0: [("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB29NWBK60161331926819")],
        1: [],
        2: [("local_phone", "0171 555 0199"), ("local_phone", "(555) 555-0123")],
        3: [],
    }
    near, far = [r["spans"][0]["score"] for r in personal_data.find_personal_data(spark.createDataFrame([(1, "phone +1 555 555 0123"), (2, "x +1 555 555 0123")], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert near > far
