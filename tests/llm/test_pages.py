from lakegate.llm.pages import BAD, GOOD, OPEN, extract_text, judge_by_neighbours, main_text, page_texts

PROSE = "The story of the river and the town is one that the people of the valley have told for as long as anyone can remember."


def test_markup_parts_are_left_out():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
      <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
      <div class="cookie-notice">We use cookies for the good of all.</div><main><article><header><h1>Title &amp; more</h1></header>
      <p>{PROSE}<p>Short&nbsp;one.<br>Two <b>bo</b>ld</p><!-- <p>no</p> --><aside>{PROSE}</aside><div class="ad banner">Buy</div>
      <form><label>Mail</label></form><section id="comments"><p>{PROSE}</p></section></article></main><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"Title & more {PROSE} Short one. Two bold"


def test_pages_without_an_article_are_judged_by_their_text():
    links = "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(12))
    page = f"<body><ul>{links}</ul><h1>Headline</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p><ul>{links}</ul></body>"
    assert main_text(page) == f"Headline {PROSE} Short. {PROSE}"


def test_marks_around_the_article_do_not_cut_it():
    teaser = "<p>A teaser of the day that is here for you and for all of the others to read on the site.</p>"
    for page in (
        f'<form id="aspnetForm"><nav><a href="/">Home</a></nav><div><p>{PROSE}</p></div></form>',
        f'<div class="elementor-widget-container"><p>{PROSE}</p></div><footer>{teaser}</footer>',
        f'<div class="content has-sidebar"><p>{PROSE}</p><div class="sidebar">{teaser}</div></div>',
        f'<article class="post tag-advertising"><p>{PROSE}</p></article>',
        f'<div class="widget"><article><p>{PROSE}</p></article></div><div class="ad">{teaser}</div>',
        f'<article><p>{PROSE}</p></article><aside class="related"><article>{teaser}</article></aside>',
        f'<article><p>{PROSE}</p></article><ol id="comments">' + f'<li class="comment"><article>{teaser}</article>' * 5 + "</ol>",
    ):
        assert main_text(f"<html><body>{page}</body></html>") == PROSE, page


def test_a_story_outside_the_article_elements_is_kept():
    cards = "".join(f'<article><a href="/{i}">Card number {i}</a></article>' for i in range(5))
    assert main_text(f"<body><div><h1>Headline</h1><p>{PROSE}</p><p>Short.</p></div>{cards}</body>") == f"Headline {PROSE} Short."
    links = "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(5))
    assert main_text(f"<ul>{links}</ul><article><h1>Headline</h1><p>By me</p><p>{PROSE}</p></article>") == f"Headline By me {PROSE}"


def test_linked_text_of_an_article_is_kept():
    related = '<h3><a href="/1">Other headline</a></h3><h3><a href="/2">Another headline</a></h3>'
    page = f'<article><h1><a href="/">Headline</a></h1><p>{PROSE}</p><p><a href="/r">Full report</a></p><p>{PROSE}</p>{related}</article>'
    assert main_text(page) == f"Headline {PROSE} Full report {PROSE}"


def test_anchors_of_headings_are_no_marks():
    for anchor in ("menu", "search", "comments"):
        assert main_text(f'<article><p>{PROSE}</p><h2 id="{anchor}">Part two</h2><p>{PROSE}</p></article>') == f"{PROSE} Part two {PROSE}"
    replies = f'<h2 id="comments">2 comments</h2> <ol class="comments"><li>{PROSE}</ol>'
    assert main_text(f"<article><p>{PROSE}</p>{replies}</article>") == PROSE


def test_languages_without_listed_stop_words():
    links = "".join(f'<li><a href="/{i}">{i}</a></li>' for i in range(9))
    for text in (
        "Река течёт через старый город, и люди долины рассказывают о ней столько, сколько кто-либо помнит.",
        "Rzeka płynie przez stare miasto, a ludzie doliny opowiadają o niej tak długo, jak ktokolwiek pamięta.",
    ):
        assert main_text(f"<body><ul>{links}</ul><div>{text}</div><ul>{links}</ul></body>") == text


def test_a_list_of_names_between_paragraphs_is_kept():
    names = "Anna Berg, Boris Celan, Clara Duval, David Ernst, Emma Fischer, Felix Gomez, Greta Hansen, Hugo Ibarra."
    assert main_text(f"<div><p>{PROSE}</p><p>{names}</p><p>{PROSE}</p></div>") == f"{PROSE} {names} {PROSE}"


def test_a_cookie_notice_without_a_telling_name_is_left_out():
    notice = "We use cookies to give you the best of the site and to see how it is used by all of you."
    for page in (f"<div>{notice}</div><div><p>{PROSE}</p></div>", f"<div><p>{PROSE}</p></div><div>{notice}</div>"):
        assert main_text(page) == PROSE
    recipe = "Let the cookies cool on a rack and keep them in a tin for as long as you can resist them."
    assert main_text(f"<h1>Cookies</h1><p>{PROSE}</p><p>{recipe}</p>") == f"Cookies {PROSE} {recipe}"


def test_broken_and_odd_pages():
    assert [main_text(h) for h in (None, "", "plain words", "<p>a<", "<p>a <b>b</p", "<article><p>x &am", "<p>x<!-- open <p>y", "</div></p>z", "<nav>only")] == [
        "", "", "plain words", "a<", "a b", "x &am", "x", "z", ""]
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"


def test_comments_open_only_where_markup_counts():
    for start in ('<script>var s="<!--";</script>', "<style>/* <!-- */</style>", "<title>a <!-- b</title>", "<textarea><!--</textarea>",
                  '<a title="<!--"></a>', "<!-->", "<!--->", "<!-- a --!>", "<!--[if !IE]><!-->"):
        assert main_text(f"{start}<p>{PROSE}</p>") == PROSE, start
    assert main_text(f"<title>open<body><p>{PROSE}</p><!-- never closed <p>{PROSE}</p>") == PROSE


def test_open_blocks_follow_the_nearest_decided_one():
    assert judge_by_neighbours([OPEN, BAD, OPEN, OPEN, GOOD, OPEN]) == [BAD, BAD, BAD, GOOD, GOOD, GOOD]
    assert judge_by_neighbours([BAD, OPEN, GOOD]) == [BAD, GOOD, GOOD]
    assert judge_by_neighbours([OPEN, OPEN]) == [GOOD, GOOD] and judge_by_neighbours([]) == []


def test_every_page_keeps_its_article(spark, data_root):
    tables = f"{data_root}/odd"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = page_texts(spark, tables).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert all("track(" not in r.text and "©" not in r.text for r in rows)
    empty = spark.createDataFrame([], "html string, text string")
    assert empty.select(extract_text(empty.html)).count() == 0
