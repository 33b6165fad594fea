"""Operators on training text against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from newsindex.llm.chat import digest_windows, escape, format_conversations, unescape
from newsindex.llm.decontamination import contaminated_documents, without_contamination
from newsindex.llm.language_model import score_texts
from newsindex.llm.mixing import mix_sources, mixed_documents
from newsindex.llm.near_duplicates import choose_bands, keep_one_of_each, near_duplicates
from newsindex.llm.quality import measure_documents, without_poor_documents
from newsindex.llm.repeated_passages import remove_repeated_passages
from newsindex.llm.secrets import PARTS, SURE, WEAK, _pieces, find_secrets, without_secrets
from newsindex.llm.token_counts import count_tokens
from newsindex.llm.toxicity import score_toxicity

WORD = re.compile(r"[^ \t-\r]+")
# Extra columns carry names that the operators use themselves.
COLUMNS = "doc_id long, text string, source string, n_chars long, row long, hash string, host int, size string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), 1, "x", 2, "y") for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and long texts, ties and repeated rows."""
    long = " ".join(prose(1, 30_000))
    return documents(spark, [
        (1, None, "a"), (2, "", None), (3, " \n\t", "a"), (4, "one", "b"), (4, "one", "b"), (None, "one", "b"),
        (None, None, None), (5, long, "a"), (6, long, "a"), (7, "é" * 50 + " ü", None), (8, "\n".join(["same line here"] * 40), "b")])


def labels(spark, rows=((4, 1), (5, 0), (None, 1), (6, None))):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def items(spark, rows=((1, None), (2, ""), (None, "a b c d e f"), (3, "a b"))):
    return spark.createDataFrame(rows, "item_id long, text string")


ROW_BY_ROW = {
    "near_duplicates": near_duplicates, "quality": measure_documents, "secrets": find_secrets, "mixing": mix_sources,
    "passages": remove_repeated_passages, "likelihoods": lambda d: score_texts(d, F.col("doc_id") != 5),
    "toxicity": lambda d: score_toxicity(d, labels(d.sparkSession))}


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_one_row_for_each_odd_row(spark, odd, name):
    got = ROW_BY_ROW[name](odd).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r["doc_id"]) for r in odd.collect())
    assert ROW_BY_ROW[name](odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [without_poor_documents, keep_one_of_each, without_secrets, mixed_documents,
                                   lambda d: without_contamination(d, items(d.sparkSession))])
def test_filters_keep_the_columns(odd, stage):
    for given in (odd, odd.limit(0)):
        got = stage(given)
        assert got.columns[:len(odd.columns)] == odd.columns
        assert got.count() <= given.count()


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(s, 60) for s in range(12)]
    texts = []
    for s, words in enumerate(base):
        for edit in range(s % 5):
            changed = list(words)
            for k in range(edit):
                changed[7 + 20 * k] = f"edit{edit}x{k}"
            texts.append(" ".join(changed))
    texts += [texts[3], texts[3].replace(" ", "\n")]
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [[j for j, b in enumerate(grams) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(grams)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(texts))]
    got = near_duplicates(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), recall=0.99999).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {
        i: (classes[i], len(links[i])) for i in range(len(texts))}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_passages_equal_a_scan_of_all_windows(spark):
    shared, other = prose(1, 70), prose(2, 49)
    texts = {1: prose(3, 30) + shared + prose(4, 20), 2: shared[5:60], 3: prose(5, 9) + shared[:55] + other,
             4: other + prose(6, 40), 5: prose(3, 30) + shared + prose(4, 20), 6: shared + shared}
    first, want = {}, {}
    for i, w in texts.items():
        gone = set()
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a:a + 50]), i) < i:
                gone.update(range(a, a + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    got = remove_repeated_passages(documents(spark, [(i, "\n ".join(w), "a") for i, w in texts.items()])).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == want


def test_rearranged_test_items_are_found(spark):
    item = prose(1, 40)
    moved = prose(2, 30) + item[20:] + prose(3, 5) + item[:20]
    rows = [(1, " ".join(moved), "a"), (2, " ".join(prose(4, 90)), "a"), (3, " ".join(item).upper() + "!", "a"),
            (4, " ".join(prose(5, 30) + item[:10]), "a")]
    got = contaminated_documents(documents(spark, rows), items(spark, [(7, " ".join(item)), (8, None)])).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"]) for r in got} == {(1, 7, 1.0, 2), (3, 7, 1.0, 1)}


def test_weak_secrets_need_another_part(spark):
    # All credentials are made up for the test.
    weak, key = "Zx9" + "aB3dE" * 6, "AKIA" + "Q7" * 8
    texts = [f"see {weak} there", f"é {key} then {weak}", f"{key}{' ' * 400}{weak}", 'token = "short" password: "longenough1"']
    got = {r["doc_id"]: [(texts[r["doc_id"]][s["start"]:s["end"]], s["kind"]) for s in r["secrets"]]
           for r in find_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert got == {0: [], 1: [(key, "access"), (weak, "weak")], 2: [(key, "access")],
                   3: [('password: "longenough1', "assign")]}
    masked = {r["doc_id"]: r["text"] for r in without_secrets(documents(spark, [(1, texts[1], "a"), (0, texts[0], "a")])).collect()}
    assert masked == {0: texts[0], 1: "é [secret] then [secret]"}


def test_only_texts_that_can_hold_a_secret_are_split(spark):
    # All credentials are made up for the test. A random-looking string needs another part in its text.
    weak, key = "Zx9" + "aB3dE" * 6, "AKIA" + "Q7" * 8
    texts = [f"see {weak} there", f"{weak} {key}", f"login: me {weak}", "Note: a = b, see http:// there", "", None]
    rows = documents(spark, [(i, t, "a") for i, t in enumerate(texts)]).select("doc_id", *(
        F.size(_pieces(F.coalesce("text", F.lit("")), *spec)).alias(spec[0]) for spec in SURE + WEAK + PARTS)).collect()
    assert {r["doc_id"]: [kind for kind in r.asDict() if kind != "doc_id" and r[kind]] for r in rows} == {
        0: [], 1: ["access", "weak"], 2: ["weak", "account"], 3: [], 4: [], 5: []}


def test_no_row_keeps_its_secrets(spark):
    # All credentials are made up for the test.
    key, other = "AKIA" + "Q7" * 8, "0123456789abcdef" * 3
    texts = [f"key {key}", f"{'é' * 4090} {key} and\n{other}" * 3, f"token={other}", "nothing", None, f"{key} " * 20_000]
    rows = [(i, t, "a") for i in (None, 1, 1) for t in texts]
    got = [(r["doc_id"], r["text"], r["n_chars"]) for r in without_secrets(documents(spark, rows)).collect()]
    def masked(text):
        return text and re.sub(f"(token=)?{other}|{key}", "[secret]", text)
    assert sorted(got, key=str) == sorted(((i, masked(t), len(masked(t) or "")) for i, t, _ in rows), key=str)


def test_secrets_equal_a_plain_scan(spark):
    # Made-up texts of fragments that look like parts of credentials.
    patterns = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 8),
                "access": (r"AKIA[A-Z0-9]+", 0, 0, 16), "hex": (r"[0-9a-f]+", 0, 0, 32)}
    draw = random.Random(8)
    parts = ["password", "API_KEY", "token", '"', ":", " = ", " ", "\n", "AKIA", "ABCDEF0123", "0123456789abcdef", "é", "x.y-", "longvalue"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    got = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["secrets"] if x["kind"] != "weak"]
           for r in find_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), n, kind, m.end()) for n, (kind, (p, flags, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(p, text, flags | re.A) if len(m[group]) >= least]
        assert got[i] == [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_long_dotted_texts_are_scanned_in_time(spark):
    # Made-up text in which a scheme could begin anywhere.
    text = "://" + "a." * 500_000 + " http://host/path AKIA" + "Q7" * 8
    assert [x["kind"] for x in find_secrets(documents(spark, [(1, text, "a")])).first()["secrets"]] == ["access"]


def test_mixture_keeps_rows_without_id_and_a_column_of_its_name(spark):
    given = documents(spark, [(None if i % 2 else 7, "w " * (1 + i % 5), "a") for i in range(400)]).withColumnRenamed("size", "copies")
    got = mixed_documents(given)
    assert got.columns == given.columns
    taken = got.agg(F.sum(F.col("copies") * F.floor(F.length("text") / 2))).first()[0]
    assert abs(taken - 1.5 * 1200) <= 5 and got.where("doc_id IS NULL").count() > 150
    assert set(r["copies"] for r in got.select("copies").distinct().collect()) <= {1, 2}


def test_mixture_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), f"s{i % 4}" if i % 9 else None) for i in range(600)]
    got = mix_sources(documents(spark, rows)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["most"] <= 2 for r in got)
    assert sum(r["target"] for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got))


def test_rates_tilt_with_size(spark):
    # Log-odds of a copy are a line in the size; documents of one size have one rate.
    rows = [(i, " ".join(["w"] * 2 ** (4 + i % 4)), f"s{i % 3}") for i in range(300)]
    got = mix_sources(documents(spark, rows), weights=(3, 2, 1), share=1.0).collect()
    for source in {r["source"] for r in got}:
        rates = {(r["size"], round(r["rate"], 9)) for r in got if r["source"] == source}
        assert len(rates) == 4
        (a, x), (b, y), (c, z), _ = sorted((size, math.log(rate / (2 - rate))) for size, rate in rates)
        assert (y - x) / (b - a) == pytest.approx((z - y) / (c - b), abs=1e-6)
        assert sum(r["rate"] * r["size"] for r in got if r["source"] == source) == pytest.approx(
            next(r["target"] for r in got if r["source"] == source))


def test_lines_of_many_documents_are_taken_out(spark):
    rows = [(i, "\n".join([" ".join(prose(i, 30)), "All rights   reserved"]), "a") for i in range(30)]
    rows += [(100 + i, " ".join(prose(99, 40)), "a") for i in range(40)]  # copies aren't boilerplate
    rows += [(200, "all rights reserved\nfew words", "a")]
    # Neither copies of a text with the line nor several of it in one text hide that many have it.
    rows += [(300 + i, " ".join(prose(98, 40)) + "\nall rights reserved" * 3, "a") for i in range(90)]
    got = {r["doc_id"]: r for r in without_poor_documents(documents(spark, rows)).collect()}
    assert set(got) == set(range(30)) | set(range(100, 140)) | set(range(300, 390))
    assert got[300]["text"] == " ".join(prose(98, 40))
    assert got[3]["text"] == " ".join(prose(3, 30)) and got[3]["n_chars"] == len(got[3]["text"])


def test_lines_of_very_many_unrelated_texts_are_taken_out(spark):
    # Texts over one small vocabulary, as on a large host; then texts that are menu by four fifths.
    vocabulary, menu = prose(5, 300), [" ".join(prose(50 + i, 8)) for i in range(10)]
    def own(i, n):
        return " ".join(random.Random(i).choices(vocabulary, k=n))
    rows = [(i, own(i, 60) + "\nall rights reserved", "a") for i in range(3000)]
    rows += [(5000 + i, "\n".join([*menu, own(5000 + i, 20)]), "b") for i in range(100)]
    got = {r["doc_id"]: r for r in measure_documents(documents(spark, rows)).collect()}
    assert all(got[i]["n_shared_words"] == 3 for i in range(3000))
    assert all(got[5000 + i]["n_shared_words"] == 80 for i in range(100))


def test_lines_of_near_copies_stay(spark):
    # Each copy has another word changed, in one of ten lines.
    lines = [prose(70 + i, 30) for i in range(10)]
    def copy(i):
        return "\n".join(" ".join([*x[:i % 30], f"changed{i}", *x[i % 30 + 1:]] if k == i % 10 else x) for k, x in enumerate(lines))
    got = measure_documents(documents(spark, [(i, copy(i), "a") for i in range(1000)]))
    assert got.where("n_shared_words > 0 OR NOT kept").count() == 0


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(w for _ in range(40) for w in draw.choice([("red", "apple"), ("blue", "sky"), ("old", "tree")])), "a")
            for i in range(200)]
    got = score_texts(documents(spark, rows), F.col("doc_id") % 5 != 1).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert got["score"] > 0.75 * got["base"]


def test_toxicity_of_held_out_texts(spark):
    # "grumbled" stands in for abuse.
    rows = [(i, " ".join(prose(i, 20) + ["grumbled"] * (i % 4 == 0)), "a") for i in range(800)]
    marks = labels(spark, [(i, int(i % 4 == 0)) for i in range(600)])
    got = score_toxicity(documents(spark, rows), marks).where("doc_id >= 600").collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got) >= 0.98 * len(got)


@pytest.mark.parametrize("rule", ["first", "most"])
def test_tokens_of_lines_add_up(spark, odd, rule):
    from newsindex.llm.token_counts import _encoding
    import os
    encoding, _ = _encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    given = documents(spark, [(1, "ab cd\n\n\n  ef\nç", "a"), (2, None, "a"), (3, "x" * 70 + "\n", "a")])
    got = {r["doc_id"]: (r["n"], r["end"]) for r in count_tokens(given, rule=rule).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect()}
    assert got == {r["doc_id"]: (len(encoding.encode_ordinary(r["text"] or "")), len(r["text"] or "")) for r in given.collect()}
    assert count_tokens(odd.limit(0)).count() == 0


def test_long_runs_are_counted(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "a." * 500_000]
    got = count_tokens(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.max("end").alias("end"))
    assert all(r["n"] > 0 and r["end"] == len(texts[r["doc_id"]]) for r in got.collect())


@pytest.mark.parametrize("system", [5, 150])
def test_windows_keep_their_budget_and_repeat_history(spark, system):
    # Made-up turns; some imitate the control strings, which grow when they are escaped.
    from newsindex.llm.chat import _tokenizer, read_window
    import os
    encode = _tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    turns = [(1, 0, "system", "rule " * system)] + [
        (1, t, ["user", "assistant"][t % 2], "<|im_end|>" * (t % 7) + f" turn{t}" * (3 + t * 7 % 12)) for t in range(1, 60)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=200, history=60).collect()
    said = [(r, t) for _, _, r, t in turns]
    at = 0
    for w in windows:
        assert len(encode(w["text"]).ids) == w["n_tokens"] <= 200
        here = list(read_window(w["text"]))
        shown, new = here[:w["n_shown"]], here[w["n_shown"]:]
        assert new == said[at:at + len(new)]
        again = shown[1:] if shown and shown[0] == said[0] else shown
        assert again == said[at - len(again):at]
        at += len(new)
    assert at == len(said) and len(windows) > 3
    assert any(w["n_shown"] for w in windows)
    assert system > 100 or all(next(read_window(w["text"])) == said[0] for w in windows)


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns, some of which imitate the control strings.
    said = ["<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|> <\\|", None, "", "word " * 300, "fine"]
    turns = [(c, t, ["system", "user", "assistant", "us\ner\\n", None][(c + t) % 5], said[(c * t + t) % 6]) for c in range(8) for t in range(9)]
    turns += [(None, None, None, None), (3, 4, "user", "again"), (3, 4, "user", "again")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(frame, budget=200, history=40)
    got = {r["conv_id"]: r for r in digest_windows(windows).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or ""))
        whole = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own)
        loss = "".join(x or "" for _, _, r, x in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert digest_windows(format_conversations(frame.limit(0))).count() == 0
    assert all(unescape(escape(x)) == x for x in ("<|", r"<\|", r"<\\|", "<", r"\|", "<<|"))
