"""The search for the most similar earlier sets of message kinds."""

import datetime as dt
import random

from logweave.plans import bursts


def test_closest_sets_keeps_only_the_most_alike(spark):
    """All sets share a kind, yet each burst gets only its best partners, the same as by comparing all."""
    dice, t0 = random.Random(5), dt.datetime(2024, 5, 1)
    made = {i: sorted({"all", *dice.choices("abcdefghijklmnop", k=dice.randint(2, 6))}) for i in range(150)}
    at = lambda i, s=0: t0 + dt.timedelta(seconds=10 * i + s)
    name = {i: hash(tuple(kinds)) for i, kinds in made.items()}
    table = spark.createDataFrame([(name[i], at(i), at(i, 3), kinds) for i, kinds in made.items()], "set long, start timestamp, end timestamp, kinds array<string>")
    got = {(r.set, r.start, r.past_set, round(r.likeness, 9)) for r in bursts.closest_sets(table).collect()}
    share = lambda a, b: round(len({*a} & {*b}) / len({*a} | {*b}), 9)
    want = set()
    for i in range(1, len(made)):
        past = {name[j]: share(made[i], made[j]) for j in range(i)}
        want |= {(name[i], at(i), p, s) for p, s in past.items() if s == max(past.values())}
    assert got == want
