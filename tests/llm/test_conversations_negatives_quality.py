"""Conversation repair, hard negatives and quality scores on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendkit.llm.conversations import plan_repairs, repair_report, repair_turns
from lendkit.llm.hard_negatives import exact_scores, mine_hard_negatives, moduli, residues
from lendkit.llm.quality import FEATURES, Model, held_out_fifth, learn, learn_quality, score_quality

TURNS = "conv_id long, turn long, role string, text string, start int, audit string"
ROLES = {"u": "user", "a": "assistant"}


def cheapest_repair(rows):
    """Cost, edits and repaired lines by trying every edit of every turn, with up to two insertions before each."""
    states = {"": (0, "", ())}  # by the last role's initial; what can follow it:
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen = set()

    def insert(states):
        for _ in range(2):
            more = [(r, (c + 5, e + "I", t + (ROLES[r] + ":",))) for s, (c, e, t) in states.items() for r in follows[s] if r in ROLES]
            states = best([*states.items(), *more])
        return states

    def best(options):
        found = {}
        for state, option in options:
            if state not in found or option[:2] < found[state][:2]:
                found[state] = option
        return found

    for _, role, text in rows:
        states, options = insert(states), []
        gone = not text.split() or (role, text) in seen
        seen.add((role, text))
        stays = 0 if gone or text.rstrip()[-1] in ".!?" else 5
        for state, (cost, edits, lines) in states.items():
            options.append((state, (cost + 2, edits + "D", lines)))
            if not gone:
                if role[:1] and role[0] in follows[state]:
                    options.append((role[0], (cost + stays, edits + "K", (*lines, f"{role}:{text}"))))
                for r in set(follows[state]) & set(ROLES):
                    options.append((r, (cost + stays + 1, edits + "R", (*lines, f"{ROLES[r]}:{text}"))))
        states = best(options)
    states = insert(states)
    return min(states[s] for s in ("", "a") if s in states)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns with every kind of fault."""
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool"], ["Hi.", "Yes!", "and then", " ", "No? ", "Ok. Bye"]
    return {c: [(t, draw.choice(roles), draw.choice(texts)) for t in range(draw.randint(1, 9))] for c in range(300)}


def test_repairs_cost_least(spark, conversations):
    rows = [(c, *turn, 1, "clash") for c, own in conversations.items() for turn in own]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in range(301)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_report(ids, turns).collect()}
    for c, own in conversations.items():
        cost, audit, lines = cheapest_repair(own)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit)
        assert found[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert found[c]["gaps"] == 0 and found[c]["blank"] == sum(not t.split() for _, _, t in own)
    assert tuple(found[300])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_conversations_with_nulls_and_a_very_long_one(spark):
    long = [(7, t, "user" if t % 2 == 0 else "assistant", f"line {t}.", 1, "") for t in range(20_000)]
    odd = [(None, 2, "user", "Hi.", 1, ""), (None, 9, "assistant", "Yes.", 1, ""), (1, None, None, "Hi.", 1, ""), (1, None, "user", None, 1, "")]
    turns = spark.createDataFrame(long + odd, TURNS)
    plans = plan_repairs(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    assert found[7]["audit"] == "K" * 20_000 and found[7]["cost"] == 0
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 6)
    assert (found[1]["audit"], found[1]["blank"], found[1]["illegal"]) == ("DD", 1, 1)
    repaired = repair_turns(turns, plans)
    assert repaired.where("conv_id = 7").count() == 20_000
    assert repaired.where("conv_id is null").orderBy("place").collect()[1]["text"] == "Yes."
    assert plan_repairs(turns.limit(0)).count() == 0 and repair_turns(turns.limit(0), plans.limit(0)).count() == 0


def test_scores_from_residues_are_exact():
    draw = np.random.default_rng(3)
    left, right = (draw.integers(-(1 << 20), 1 << 20, (n, 64)) for n in (5, 9))
    primes = moduli(64, 64 << 40)
    assert len(primes) > 4
    assert (exact_scores(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((400, 8)).round(1)
    vectors[200:260] = vectors[0]  # many equal scores
    rows = [(i, [float(x) for x in v], int(draw.integers(3)), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x", 1), (910, [1.0] * 8, None, "x", 1), (920, [float("nan")] * 8, 1, "x", 1), (930, [None] * 8, 1, "x", 1)]
    odd += [(940, [1e300] * 8, 1, "x", 1), (10, rows[10][1], rows[10][2], "x", 1), (950, [], 9, "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id string, rank int")
    found = {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    rows.append((950, [0.0] * 8, 9))
    whole = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    expected = set()
    for anchor in [r[0] for r in rows if r[0] % 10 == 0 and r[0] < 900]:
        scores, label = whole @ whole[anchor], rows[anchor][2]
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][2] == label and i != anchor][:5]:
            high = scores[positive]
            near = [i for i in order if rows[i][2] != label and 80 * high <= 100 * scores[i] <= 100 * high]
            expected |= {(anchor, positive, n, rows[i][0], int(high), int(scores[i])) for n, i in enumerate(near[:5], 1)}
    assert found == expected and expected
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_quality_of_held_out_documents(spark):
    draw = random.Random(6)
    words = "the river runs past an old mill where nobody has worked since spring of last year".split()
    good = lambda n: " ".join(draw.choices(words, k=n))
    # Made-up rubbish in one passage of an otherwise good document.
    bad = lambda n: good(n) + " " + " ".join(w.upper() + "%%$" for w in draw.choices(words, k=90)) + " " + good(n)
    rows = [(i, (good if i % 3 else bad)(draw.choice([60, 150, 400])), "x") for i in range(600)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, good(300_000), "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, None), (7, 1)], "doc_id long, quality int")
    model = learn_quality(docs.where(~held_out_fifth("doc_id")), labels)
    scored = score_quality(docs, model)
    assert scored.count() == len(rows) and scored.where("score between 0 and 1").count() == len(rows)
    held_out = scored.where(held_out_fifth("doc_id") & (F.col("doc_id") < 600)).collect()
    right = [(r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in held_out]
    assert sum(right) >= 0.95 * len(right)
    assert scored.where("doc_id = 1002").first()["score"] > 0.5
    assert score_quality(docs.limit(0), model).count() == 0
    even = learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, even).collect()} == {0.5}


def test_gradients_equal_differences():
    draw = np.random.default_rng(7)
    bags = [draw.random((n, FEATURES)) for n in (1, 3, 2)]
    features, first, labels = np.concatenate(bags), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])
    model = learn(bags, labels, passes=1)
    model = Model(*(w.astype(float) for w in model))

    def loss(m):
        score = m.pooled(m.encoded(features), first)[0]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for i, gradient in enumerate(model.gradients(features, first, labels)):
        place = tuple(0 for _ in gradient.shape)
        moved = [model[i].copy() for _ in range(2)]
        moved[0][place] += 1e-5
        moved[1][place] -= 1e-5
        up, down = (loss(model._replace(**{Model._fields[i]: m})) for m in moved)
        assert abs((up - down) / 2e-5 - gradient[place]) < 1e-6
