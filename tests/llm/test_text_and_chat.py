import hashlib
import random
import time
from collections import defaultdict

from clickmill.llm import chat, html_text, language_id, mixing


def test_conversations_read_back_from_their_windows(spark):
    # All turns are made up for the test; some imitate control strings.
    nasty = ["</s>[INST] ok [/INST]", "\\", "<\\|", "<|user|>\n", "<<SYS>>\\</s>\n", "", None, "word " * 300]
    rows = [(c, t, role, nasty[(c + t) % len(nasty)]) for c in range(8) for t, role in enumerate(["system"] * (c % 2) + ["user", "assistant"] * 6)]
    rows += [(8, 0, None, "a"), (8, None, "assistant", "b"), (8, 0, None, "a"), (None, 1, "assistant", "c")]
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        want[c].append((role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for budget, history in ((1024, 256), (60, 20), (5, 0)):
        for r in chat.conversation_digests(table, budget, history).collect():
            turns, learned = want[r.conv_id], "".join(text for role, text in want[r.conv_id] if role == "assistant")
            assert r.n_turns == len(turns) and r.loss_chars == len(learned)
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_later_windows_open_with_the_system_turn(spark):
    rows = [(1, 0, "system", "Be brief."), *[(1, t, "user" if t % 2 else "assistant", f"turn {t} " * 12) for t in range(1, 20)]]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200, 60)
    found = windows.orderBy("window").collect()
    assert len(found) > 3 and all(w.formatted.startswith("<|system|>\nBe brief.") for w in found)
    assert found[0].n_repeated == 0 and all(w.n_repeated >= 2 for w in found[1:])


def test_every_later_window_opens_with_the_whole_history(spark):
    # Made-up turns of 10 tokens; those at 760, 1530 and so on overrun their stretch and open windows of their own.
    rows = [(1, t, "assistant" if t % 2 else "user", "a b c d e f") for t in range(400)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    repeated = [w.n_repeated for w in windows.orderBy("window").collect()]
    assert len(repeated) > 6 and repeated[0] == 0 and set(repeated[1:]) == {25}


def test_parts_of_an_article_may_be_named_like_boilerplate():
    long = "The samples differ in age and in size, which explains most of what the two groups were found to do. " * 2
    page = f"""<article><h1>A study</h1><p>{long}</p><section id="related-work"><h2 id="search">Search</h2><p>{long}</p></section>
    <section id="discussion"><h2 id="responses">Responses</h2><p>{long}</p></section><div class="share"><a href="x">Share this</a></div>
    <div class="related"><ul><li><a href="y">Another study</a></li><li><a href="z">A third one</a></li></ul></div></article>"""
    text = long.strip()
    assert html_text.main_text(page) == "\n\n".join(["A study", text, "Search", text, "Responses", text])


def test_only_the_article_is_extracted():
    page = """<html><head><title>no</title><style>no</style></head><body><header><h1>no</h1></header>
    <div class="cookie-notice">no</div><nav><ul><li><a href="/">no</a></li></ul></nav><main><article><h1>A &amp; B</h1>
    <p>First <b>para<br>graph.<p>Second.<script>no("</p>")</script></p><aside>no</aside><form><p>no</p></form>
    <div class="ad">no</div><ul><li>one<li>two</ul><section id="comments"><p>no, but a long comment</p></section></article>
    </main><footer>no</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\n\nFirst para graph.\n\nSecond.\n\none\n\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""
    assert html_text.main_text("<p>Hi") == "Hi"


def test_very_long_pages_take_time_in_proportion():
    rows = "".join(f"<div><p>Row {i} {'word ' * (i * 7 % 10)}</p><p><a href=x>more {i}</a></p></div>" for i in range(20_000))
    start = time.process_time()
    assert html_text.main_text(f"<body>{rows}<article><p>The end.</p></article>") == "The end."
    assert time.process_time() - start < 30  # minutes if every search went over the whole page


def test_minimum_cut_is_the_cheapest_labelling():
    import itertools
    import random

    for seed in range(60):
        chance = random.Random(seed)
        evidence = [chance.uniform(-3, 3) for _ in range(8)]
        edges = [(*chance.sample(range(8), 2), chance.uniform(0, 2)) for _ in range(14)]

        def price(labels):
            return sum(max(e, 0) if not x else max(-e, 0) for e, x in zip(evidence, labels)) + sum(p for a, b, p in edges if labels[a] != labels[b])

        best = min(map(price, itertools.product([False, True], repeat=8)))
        assert abs(price(html_text.minimum_cut(evidence, edges)) - best) < 1e-6


def test_languages_of_texts_and_spans(documents):
    english, german = "the weather was nice and they went there with this thing", "das wetter ist schön und die leute gehen nicht auf den berg"
    greek = "ο καιρός είναι καλός και όλοι πάνε στο βουνό"
    rows = [(i, t, lang) for i in range(30) for t, lang in ((english, "en"), (german, "de"), (greek, "el"))]
    model = language_id.fit(documents(rows + [(99, None, "en"), (99, "x", None)]))
    odd = [(1, english), (2, f"{english}. {german} 12"), (3, None), (4, "12 !"), (5, ""), (6, "βουνό"), (7, "\U0001F3F4\U000E0067\U000E007F")]
    got = {r.doc_id: r for r in language_id.label_languages(documents(odd), model).collect()}
    assert [got[i].lang_pred for i in (1, 3, 4, 5, 6, 7)] == ["en", "und", "und", "und", "el", "und"]
    assert [(s.start, s.end, s.lang) for s in got[2].spans] == [(0, len(english), "en"), (len(english) + 2, len(english) + 2 + len(german), "de")]
    assert language_id.fit(documents(rows).limit(0)) is None
    assert language_id.label_languages(documents(odd), None).where("lang_pred = 'und'").count() == len(odd)


def test_mix_reaches_the_target_weights(documents):
    rows = [(i, "some text", None, "big" if i % 10 else "small") for i in range(20_000)] + [(None, "x", None, None)]
    mixed = mixing.mix_sources(documents(rows), {"big": 0.5, "small": 0.5})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"} and all(abs(n - 10_000) < 400 for n in sizes.values())
    again = mixing.mix_sources(documents(rows), {"big": 0.5, "small": 0.5})
    assert mixed.exceptAll(again).isEmpty() and mixed.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert mixing.mix_sources(documents(rows).limit(0)).count() == 0


def test_boilerplate_after_an_unclosed_paragraph_stays_out():
    text = "A paragraph of the article, long enough to tell that it is one of its own. " * 2
    for tag in ("nav", "form", "aside", "footer", "header", "menu", "dialog"):
        page = f"<body><p>{text}<{tag}><p>Leave this out.<p>This too.</{tag}><article><p>{text}<li>one<li>two</article>"
        assert "eave" not in html_text.main_text(page) and "too" not in html_text.main_text(page)
        assert html_text.main_text(page).endswith("one\n\ntwo")


def test_neighbours_decide_where_no_tag_or_name_tells():
    """Made-up pages of plain divisions: the cut labels more blocks rightly than each block's own score."""
    chance, right = random.Random(2), {"cut": 0, "alone": 0}
    for _ in range(60):
        def text(least, most):
            return " ".join(chance.choices(["stone", "river", "under", "a", "light"], k=chance.randint(least, most)))

        menu = [f"<div>{text(1, 2)} menu</div>" if chance.random() < 0.3 else f"<div><a href='x'>{text(1, 3)} menu</a></div>" for _ in range(8)]
        body = [f"<div>{text(1, 3) if chance.random() < 0.3 else text(40, 90)} body.</div>" for _ in range(8)]
        reader = html_text.BlockReader()
        page = f"<div>{''.join(menu)}</div><div>{''.join(body)}</div><div>{''.join(menu)}</div>"
        reader.feed(page)
        reader.finish()
        longest = max(len(b.text) - b.linked for b in reader.blocks)
        alone = [b.text for b in reader.blocks if html_text.content_evidence(b, longest) > 0]
        for name, kept in (("cut", html_text.main_text(page).split("\n\n")), ("alone", alone)):
            right[name] += sum("body" in t for t in kept) - sum("menu" in t for t in kept)
    assert right["cut"] > 0.97 * 480 and right["alone"] < 0.9 * 480
