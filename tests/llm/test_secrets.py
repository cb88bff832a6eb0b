"""Secret patterns and the random field.  All credentials here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa

from parcelwise.llm import secrets as S


def plain_pattern_spans(text):
    found = []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), m.end(), "assign"))
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return found


def test_patterns_match_their_definition():
    rng = random.Random(1)
    parts = ["token", "Secret", "api_key", "APIKEY", " = ", ":", "'", '"', "AKIA", "AKIAAKIA", "a1b2c3d4e5f6", "é", "\n", "Z9",
             "secret=token:abcdefgh", "0123456789abcdef01234567", "ABCDEFGHIJKLMNOP"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert S.pattern_spans(text) == plain_pattern_spans(text), text


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    for n in (1, 2, 4):
        emissions, steps = rng.normal(size=(n, 3)), S._forbid(rng.normal(size=(3, 3)))
        score = {tags: sum(steps[a, b] + emissions[i, b] for i, (a, b) in enumerate(zip((0, *tags), tags)))
                 for tags in itertools.product(range(3), repeat=n)}
        assert tuple(S.viterbi(emissions, steps)) == max(score, key=score.get)
        weight = {tags: np.exp(s) for tags, s in score.items()}
        want = [[sum(w for t, w in weight.items() if t[i] == k) / sum(weight.values()) for k in range(3)] for i in range(n)]
        assert np.allclose(S._marginals(emissions, steps)[0], want)


def test_decoding_in_runs_equals_decoding_whole_texts():
    rng = np.random.default_rng(4)
    decoded = 0
    for _ in range(300):
        model = S.SecretModel({}, S._forbid(rng.normal(size=(3, 3))))
        emissions = rng.normal(size=(12, 3)) * 4
        got = [S.OUTSIDE] * 12
        for first, last in model.open_runs(emissions):
            tags = S.viterbi(emissions[first:last + 1], model.steps)
            got[first:last + 1] = tags
            decoded += last - first
        assert got == S.viterbi(emissions, model.steps)
    assert 0 < decoded < 300 * 12


def test_field_tags_passphrases_and_secrets_with_symbols():
    rng = random.Random(5)
    words = "the parcel was late again because nobody at the depot had scanned it before noon on that day".split()
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(300)]
    chains = [([t.split() for t in features], tags) for text in texts for features, tags in S._examples(text)]
    model = S._fitted(chains, 12)
    for text, secret in (("the pwd: correct-horse-battery was late", "correct-horse-battery"), ("the pwd: P@ssw0rd! was late", "P@ssw0rd!"),
                         ("passphrase = qwmzkahgtrplxnvb and more", "qwmzkahgtrplxnvb")):
        assert [text[a:b] for a, b, _ in S.tagged_spans(text, model)] == [secret]
    assert not any(S.tagged_spans(text, model) for text in [*texts, "time: noon on that day", "", "!"])


def test_field_finds_secrets_that_no_pattern_knows(spark):
    rng = random.Random(3)
    made_up = lambda n, of=string.ascii_letters + string.digits: "".join(rng.choice(of) for _ in range(n - 2)) + "7x"
    rows = []
    for i in range(300):
        rows.append((i, rng.choice([f'the token = "{made_up(32)}" is set', f"password: {made_up(20)} here",
                                    f"call 0170{rng.randrange(10**7)} on 2024-01-{rng.randrange(10, 29)} at noon",
                                    f"mail to box.{rng.randrange(99999)}@mail.example.com now", "nothing 12 to see"]), "s"))
    rows += [(900, f'credential = "{made_up(32)}" is set', "s"), (901, None, None), (902, "", "s"), (None, "token=abcdef1", "s"),
             (903, "call 01701234567 on 2024-01-11 at noon " * 500, "s"), (904, "9" * 50_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = S.fit_secrets(docs.where("doc_id is null or doc_id <> 900"))
    got = {r.doc_id: r for r in S.find_secrets(docs, model).collect()}
    assert len(got) == len(rows)
    assert [s.kind for s in got[900].spans] == ["tagged"] and got[900].redacted == 'credential = "[secret]" is set'
    assert got[901].spans == [] and got[901].redacted is None and got[902].redacted == ""
    assert got[None].redacted == "[secret]" and got[903].spans == []
    assert not any(s.kind == "tagged" for i in range(300) for s in got[i].spans)
    assert S.find_secrets(docs.limit(0), S.fit_secrets(docs.limit(0))).count() == 0


def test_training_holds_each_feature_once():
    features = ["bias kinds=a left=the", "bias kinds=a right=end"]
    chains = S._chains(pa.table({"features": [features] * 50, "tags": [[0, 1]] * 50}))
    assert chains[0] == ([f.split() for f in features], [0, 1]) and len(chains) == 50
    assert len({id(f) for tokens, _ in chains for token in tokens for f in token}) == 4


def test_training_rows_are_read_one_by_one():
    rows = pa.table({"features": [["bias kinds=a left=the right=end"] * 8] * 3000, "tags": [[0] * 8] * 3000})
    tracemalloc.start()
    try:
        assert sum(len(tags) for _, tags in S._chains(rows)) == 24_000
        assert tracemalloc.get_traced_memory()[1] < 500_000
    finally:
        tracemalloc.stop()


def test_tokens_of_equal_kinds_share_their_form():
    rng = random.Random(6)
    model, before = S.SecretModel({"bias": (1.0, 2.0, 3.0)}, S._forbid(np.zeros((3, 3)))), S._form.cache_info().misses
    text = " ".join("".join(rng.choice(string.ascii_lowercase) for _ in range(9)) for _ in range(2000))
    _, tokens, gaps = S._tokens(text)
    assert tokens == text.split() and (model.emissions(tokens, gaps, []) == [1, 2, 3]).all()
    assert S._form.cache_info().misses <= before + 1


def test_remembered_tokens_are_bounded(monkeypatch):
    monkeypatch.setattr(S, "REMEMBERED", 50)
    model = S.SecretModel({"left=one": (1.0, 0.0, 0.0), "length=7": (0.0, 2.0, 0.0)}, S._forbid(np.zeros((3, 3))))
    for start in range(0, 300, 60):
        tokens = ["one", *(f"t{i}" for i in range(start, start + 60)), "x" * 70]
        found = model.emissions(tokens, np.zeros(62, int), [])
        assert found[1].tolist() == [1, 0, 0] and found[-1].tolist() == [0, 2, 0] and not found[2:-1].any()
        assert len(model._places) == 61
