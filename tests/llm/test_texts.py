"""Tokens, packing, secrets, chat examples and web pages against direct computations."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfcast.llm import main_text as main_text_module
from shelfcast.llm import packing
from shelfcast.llm.chat import digest_examples, expand_replies
from shelfcast.llm.main_text import main_text
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.secrets import checksum, redact_secrets, secret_spans
from shelfcast.llm.token_ids import token_digests

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    None, "", " ", "Hello  wor<|endoftext|>ld\x1c á\u0085", "x" * 5000, "ab'ſtß" * 900, "abcdefgh!!''s" * 500, "é" * 3000,
    "one two three " * 900, "\U0001f600\U0001f601" * 1500, "tie", "tie",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, piece string, copies int")


def ids_of(file, texts):
    found = Tokenizer.from_file(os.path.join(FOLDER, file))
    found.no_truncation()
    found.no_padding()
    return found, [found.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_digests_of_short_and_cut_texts(spark):
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        found, ids = ids_of(file, ODD_TEXTS)
        rows = token_digests(docs_of(spark, ODD_TEXTS), os.path.join(FOLDER, file), long=700).collect()
        expected = {i: (len(x), sha(" ".join(map(str, x))), sha(found.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)}
        assert {r[0]: tuple(r[1:]) for r in rows} == expected and len(rows) == len(ids)


def test_packing_uses_every_token_once(spark):
    ids = [x + [0] for x in ids_of("byte_bpe_50k.json", ODD_TEXTS)[1]]
    rows = pack_documents(docs_of(spark, ODD_TEXTS), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), size=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        texts[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [(p, len(ids[i])) for i, p in texts.items()] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == size if size else end in {2**k for k in range(9)}
    assert len(texts) == len(ids)
    assert pack_documents(docs_of(spark, ODD_TEXTS).limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_secrets_by_kind(spark):
    # All credentials here are made up for the test.
    random_part = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1"
    token = f"ghp_{random_part}{checksum(random_part)}"
    texts = [
        None, "", f"İ {token} and {token[:-1]}!", "PassWord: 'abc123' token=ab secret = x.y-z/9=", "paſſword=abcdefgh", "AKIA" + "A" * 16 + " AKIA" + "A" * 15,
        "deadbeef" * 3 + "G" + "0" * 23, "token token=tokentoken", "api_key=apikey=abcdef",
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_spans(docs_of(spark, texts)).collect()}
    expected = {i: [] for i in range(len(texts))}
    expected |= {2: [("github", 2, 42)], 3: [("assign", 0, 17), ("assign", 28, 45)], 5: [("access", 0, 20)], 6: [("hex", 0, 24)], 7: [("assign", 6, 22)], 8: [("assign", 0, 21)]}
    assert found == expected
    clean = {r.doc_id: r.text for r in redact_secrets(docs_of(spark, texts)).collect()}
    assert clean[0] is None and clean[7] == "token [secret]" and clean[4] == texts[4]


def test_chat_examples_read_back(spark):
    # Made-up turns, some of them full of control strings.
    turns = [
        (1, 0, "system", "a\\<|end|>\\\\"), (1, 1, "user", "</s>[INST] <|user|>"), (1, 2, "assistant", "x|>\n\\"), (1, 3, "assistant", None), (1, 4, "user", "bye"),
        (2, 0, "us|>er", "[/INST]"), (None, 1, "assistant", "b" * 50_000), (None, 1, None, ""), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"),
        (4, 0, "end", "</s"), (4, 1, "</s>", "<"), (4, 2, "", "|>"), (4, 3, "assistant", "</s></s"),
    ]
    examples = expand_replies(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, target string"))
    assert examples.where("target is not null").count() == 6
    found = {r.conv_id: r for r in digest_examples(examples).collect()}
    for conv in {t[0] for t in turns}:
        said = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        loss = "".join(text for _, role, text in said if role == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for _, role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert digest_examples(examples.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t{0}</title><style>p{{}}</style></head><body class="x"><header>Site</header><nav><a href="/">Home {0}</a></nav>
<div class="cookie-notice"><p>We use cookies {0}</p></div><main><div class="post"><h1>Title {0}</h1><p>Same <b>first</b>
line &amp; more<br>here<p>Body number {0} &lt;x&gt;</p><ul><li>one {0}<li>two</ul><div class="box"><a>Read on</a></div></div>
<section id="comments"><p>Nice {0}!</p></section></main><script>var a = "</p>{0}";</script><footer>c {0}</footer></body></html>"""


def test_main_text_leaves_the_frame_out(spark):
    rows = [(i, "http://Site.example/a", PAGE.format(i)) for i in range(6)] + [(10, None, None), (11, "odd", ""), (12, "http://one.example", "a &lt; b<p>c</p><!-- x"), (12, "http://one.example", "a &lt; b<p>c</p><!-- x")]
    found = main_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")).collect()
    expected = {i: f"Title {i}\nSame first line & more here\nBody number {i} <x>\none {i}\ntwo" for i in range(6)} | {10: "", 11: "", 12: "a < b\nc"}
    assert {r.page_id: r.text for r in found} == expected and len(found) == len(rows)
    assert all(r.n_chars == len(r.text) for r in found)
    assert re.search("cookies", PAGE)


def texts_of(spark, pages):
    rows = [(i, "http://site.example/a", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text_keeps_all_parts_of_an_article(spark):
    parts = '<h1>Title {0}</h1><div class="lead">Lead {0}</div><div class="text">Much longer text number {0}</div>'
    expected = [f"Title {i}\nLead {i}\nMuch longer text number {i}" for i in range(5)]
    for page in ("<body><div>Menu</div><article>%s</article></body>", "<body><div>Menu</div><main>%s</main></body>", "<body><div>%s</div></body>"):
        assert texts_of(spark, [(page % parts).format(i) for i in range(5)]) == expected


def test_main_text_leaves_out_only_boxes_of_most_pages(spark):
    page = '<article><p>Start {0}</p><div><img src="{0}.png"></div><p>A longer paragraph in the middle, number {0}</p><div>Text {0}</div><div>Read on</div></article>'
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Start {i}\nA longer paragraph in the middle, number {i}\nText {i}" for i in range(5)]
    # Three copies of one page with a table, and long boxes that begin alike and have one length.
    pages = ["<article><p>Prices</p><table><tr><td>12</table></article>"] * 3 + [f"<article><p>Page {i}</p><section>{'same ' * 30}{i}</section></article>" for i in range(4)]
    assert texts_of(spark, pages) == ["Prices\n12"] * 3 + [f"Page {i}\n{'same ' * 30}{i}" for i in range(4)]


def test_main_text_of_pages_wrapped_in_frame_names(spark):
    inner = '<h1>Title {0}</h1><p>The text of page number {0}</p><div class="share">Share {0}</div>'
    wrappers = ['<body class="has-sidebar">%s</body>', '<main class="with-header">%s</main>', '<article class="post has-comments">%s</article>', '<div class="has-sidebar">%s</div>', '<form id="search"><div>%s</div></form>']
    for wrapper in wrappers:
        pages = [("<html><div class='menu'>Menu</div>" + wrapper % inner).format(i) for i in range(4)]
        assert texts_of(spark, pages) == [f"Title {i}\nThe text of page number {i}" for i in range(4)]
    comments = "<article><p>Short {0}</p></article><div id='comments'><article>A comment longer than the text {0}</article></div>"
    assert texts_of(spark, [comments.format(i) for i in range(4)]) == [f"Short {i}" for i in range(4)]


def test_main_text_of_deep_and_unclosed_elements(spark):
    deep = 100_000
    pages = [
        "<article><p>First {0}</p>" + "<div>" * deep + "Deep {0}<p>Next {0}</p>" + "</div>" * deep + "<p>Last {0}</p></article><div>Menu</div>",
        "<article>" + "<font><span>" * deep + "One {0}<p>Two {0}</p>" + "</i>" * deep + "</article>",
    ]
    assert texts_of(spark, [pages[0].format(i) for i in range(2)]) == [f"First {i}\nDeep {i}\nNext {i}\nLast {i}" for i in range(2)]
    assert texts_of(spark, [pages[1].format(i) for i in range(2)]) == [f"One {i}\nTwo {i}" for i in range(2)]


def test_main_text_keeps_paragraphs_whose_names_hold_frame_words(spark):
    page = '<article><h1>T {0}</h1><p class="notice-of-intent">Intent {0}</p><div class="share-price">Price {0}</div><blockquote class="comment-quote">Quote {0}</blockquote><div class="share-buttons">Share {0}</div></article>'
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"T {i}\nIntent {i}\nPrice {i}\nQuote {i}" for i in range(4)]


def test_main_text_of_a_host_with_a_new_name_for_every_article(spark):
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    page = '<body><div class="top{1}">Menu {0}</div><article class="post {1}"><p>Text of the article {0}</p></article></body>'
    pages = [page.format(i, name(i)) for i in range(300)]
    assert texts_of(spark, pages) == [f"Text of the article {i}" for i in range(300)]
    merged = main_text_module.template(main_text_module.parse(pages[0]))
    for other in pages[1:]:
        merged = main_text_module.merge(merged, main_text_module.template(main_text_module.parse(other)))
    assert len(json.dumps(merged)) < 20_000


def test_packing_brings_a_subject_together_at_every_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 6000)  # many shards even here
    shares = []
    for documents in (300, 1500):
        pick = random.Random(documents)
        subjects = [["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(40)] for _ in range(documents // 15)]
        common = ["the", "of", "and", "to", "in", "is", "it"]
        texts = [" ".join(pick.choice(subjects[i % len(subjects)] if pick.random() < 0.5 else common) for _ in range(40)) for i in range(documents)]
        rows = pack_documents(docs_of(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), size=512).collect()
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append(r.doc_id % len(subjects))
        same = [subject == s[0] for s in sequences.values() for subject in s[1:]]
        shares.append(sum(same) / len(same))
    # By chance it would be one in 20 and one in 100.
    assert min(shares) > 0.2 and shares[1] > shares[0] - 0.05, shares


def test_shard_scores_are_bm25_of_all_terms():
    pick = np.random.default_rng(3)
    documents = [pick.integers(0, 30, n) for n in pick.integers(1, 60, 25)]
    sizes = [len(d) for d in documents]
    shard = packing.Shard(np.repeat(np.arange(len(sizes)), sizes), np.concatenate(documents), sizes)
    n, mean = len(documents), np.mean([len(d) for d in documents])
    for seed in (0, 7):
        expected = np.zeros(n)
        for term in set(documents[seed].tolist()):
            df = sum(term in d for d in documents)
            for k, d in enumerate(documents):
                tf = int((d == term).sum())
                expected[k] += np.log1p((n - df + 0.5) / (df + 0.5)) * tf * (packing.K1 + 1) / (tf + packing.K1 * (1 - packing.B + packing.B * len(d) / mean))
        assert np.allclose(shard.scores(seed), expected)
        best = next(d for d in np.argsort(-expected, kind="stable") if d != seed)
        shard.free[seed] = False
        assert expected[next(shard.neighbours(seed))] == expected[best]
