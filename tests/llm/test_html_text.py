"""Articles in marked wrappers. The pages are made up for the tests."""

import pytest

from clickstar.llm.html_text import main_text

TEXT = "The river rose in the night and by morning the lower road was under water. " * 4
BODY = f"<p>{TEXT}</p><p>{TEXT}</p>"
ALL = " ".join((TEXT * 2).split())


@pytest.mark.parametrize("wrapper", ["<div class='content with-sidebar'>", "<div id='page' class='no-sidebar'>", "<form>"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_a_marked_wrapper_keeps_its_article(wrapper, inner):
    page = f"<nav><a href=/>Home</a></nav>{wrapper}<{inner}>{BODY}</{inner}></{wrapper[1:5].strip()}><footer>Imprint</footer>"
    assert main_text(page) == ALL


def test_a_title_in_a_marked_part_of_the_article_stays():
    page = f"<article><div class='article-header'><h1>Flood</h1></div>{BODY}<div class=share><a href=/>Share</a></div></article>"
    assert main_text(page) == f"Flood {ALL}"


def test_a_second_article_stays_and_links_to_others_do_not():
    page = f"<article>{BODY}</article><article>{BODY}</article><article class=related><a href=/>More</a></article>"
    assert main_text(page) == f"{ALL} {ALL}"


def test_a_page_of_menus_has_no_text():
    assert main_text("<nav><a href=/>Home</a><a href=/b>News</a></nav><footer><a href=/c>Imprint</a></footer>") == ""


OTHERS = "<p>" + "I was there and saw all of it happen with my own eyes last night. " * 5 + "</p>"


@pytest.mark.parametrize("page", [
    f"<article>{BODY}<div class=comments>{OTHERS}</div></article>",
    f"<article>{BODY}<div class=advert>{OTHERS}</div></article>",
    f"<main><article>{BODY}</article><section id=comments>{OTHERS * 3}</section></main>",
    f"<main>{BODY}<section id=comments>{OTHERS * 3}</section></main>",
    f"<div id=page><div class=text>{BODY}</div><div class=comments>{OTHERS * 4}</div></div>",
    f"<div>{BODY}</div><div id=comments><article class=comment>{OTHERS * 3}</article></div>",
])
def test_comments_and_adverts_go_however_long_they_are(page):
    assert main_text(page) == ALL


def test_odd_markup_is_read_to_the_end():
    assert main_text(f"<![x[ ><article>{BODY}</article>") == ALL
    assert main_text("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "</article>") == "deep"
