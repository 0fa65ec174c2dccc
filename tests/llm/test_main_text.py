"""Main text extraction: articles wrapped in made-up pages come back as they were."""

import html
import random
import time

import pytest

from airtally.llm.main_text import extract_main_text, main_text, smooth

WORDS = "Über river & <stone> 3>2 café \"quote\" light it's old song plays on while rain falls softly".split()

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12)) + "</ul>"

SHELLS = {
    "article": "<body><nav>{menu}</nav><div class=ad>Buy two kettles and get one more kettle for free today only.</div>"
               "<article>{article}</article><footer>&copy; Somebody, all rights reserved everywhere.</footer>",
    "named parts": "<body class='has-sidebar no-comments'><div id=cookieNotice>We store cookies on your device to make "
                   "this page better. <button>Fine</button></div><div class='site-header'>The Daily Kettle</div>"
                   "<div class=content>{article}</div><div class='right sidebar'><h3>Most read</h3>{menu}</div>"
                   "<section id=comments><p>I read all of this and liked it, thank you very much.</p></section>",
    "bare menus": "<body><div>{menu}</div><div><div>{article}</div></div><div>{menu}</div>",
    "table layout": "<body><table><tr><td>{menu}<td>{article}</table><form>Mail: <input name=m>"
                    "<p>Enter your address to hear from us.</form>",
    "main": "<body><header><h1>The Daily Kettle</h1><p>News about kettles since the invention of the kettle.</p></header>"
            "<main role=main>{article}</main><aside><p>More about kettles can be found in our other paper.</p></aside>",
    "cut off": "<body><nav>{menu}</nav><article>{article}<script>if (1 < 2) document.write('<p>no</p>')",
}


def article(rng):
    """Blocks of text, and their html with character references, inline tags and line breaks."""
    blocks = [[rng.choice(WORDS) for _ in range(rng.choice([1, 4, 30, 80, 200]))] for _ in range(rng.randrange(3, 12))]
    blocks.append([rng.choice(WORDS) for _ in range(60)])
    written = []
    for n, words in enumerate(blocks):
        parts = [html.escape(word) for word in words]
        at = rng.randrange(len(parts))
        parts[at] = rng.choice(["<b>{}</b>", "<a href='x'>{}</a>", "{}<!-- <p>gone</p> -->", "<i>{}"]).format(parts[at])
        text = parts[0] + "".join(rng.choice([" ", "\n  ", "<br>", "&nbsp;"]) + part for part in parts[1:])
        tag = "h1" if n == 0 else "p"
        written.append(f"<{tag}>{text}" + (f"</{tag}>" if n == 0 or rng.random() < 0.7 else ""))
    return "\n".join(" ".join(words) for words in blocks), "\n".join(written)


@pytest.mark.parametrize("shell", SHELLS)
def test_articles_come_back_whole(shell):
    rng = random.Random(shell)
    for _ in range(100):
        text, written = article(rng)
        head = f"<!DOCTYPE html><html><head><title>{html.escape(text[:40])}</title><style>p {{}}</style></head>"
        page = head + SHELLS[shell].format(menu=MENU, article=written)
        assert main_text(page) == text, page


def test_odd_pages():
    assert main_text("") == ""
    assert main_text("Only &lt;text&gt;  here") == "Only <text> here"
    assert main_text("<p>One<p>Two &amp; three <![if x]><?php ?><b") == "One\nTwo & three"
    assert main_text("<nav>Home</nav><script>var a;</script>") == ""
    assert main_text("<article><p>Short.</p><p>Kept<!-- no end <p>gone</p></article>") == "Short.\nKept"


def test_smoothing_keeps_constant_ratios():
    assert smooth(smooth([5.0] * 7)) == pytest.approx([5.0] * 7)


def test_long_pages_take_time_in_proportion():
    def seconds(paragraphs):
        began = time.perf_counter()
        page = "<div><article>" + "<p>Some <b>words of a paragraph" * paragraphs + "</article>" + "<!-- " * paragraphs
        assert main_text(page).count("\n") == paragraphs - 1
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000)


def test_rows_of_the_table(spark):
    rows = [(1, "u", "<p>One. 𝄞</p>", "x"), (1, "u", "<p>One. 𝄞</p>", "x"), (2, None, None, None), (3, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(extract_main_text(pages).collect(), key=lambda row: row["page_id"])
    assert [tuple(row) for row in got] == [(1, "u", "One. 𝄞", 6)] * 2 + [(2, None, "", 0), (3, "v", "", 0)]
    assert extract_main_text(pages.where("page_id > 9")).collect() == []
