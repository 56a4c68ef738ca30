"""Labelled pages for training the main-text model.

The pages are written for this purpose and hold no real content. Each combines one page
frame with one way to mark up an article; ``data-main`` labels the article's element and
``data-aside`` parts inside it that do not belong to its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

WORD = "Later."
SHORT = "Five words stand here today."
MIDDLE = "The boats went out before noon, and nobody on the quay could say when they would return."
LONG = " ".join(["The quiet harbour town woke early, and its people walked down to the water to see the boats."] * 3)
LINKS = "".join(f'<li><a href="/{x}">{x.title()}</a></li>' for x in ("home", "news", "sport", "about us", "contact"))

ABOVE = (
    f"<nav><ul>{LINKS}</ul></nav>",
    f'<header class="site-header"><h1>Site name</h1><p>{SHORT}</p></header><div id="menu"><ul>{LINKS}</ul></div>',
    f'<div class="cookie notice banner"><p>{LONG}</p><button>Accept</button></div><div class="ad">{SHORT}</div>',
    f'<div class="topbar navigation"><a href="/">Home</a> <a href="/login">Log in</a></div><div class="advert promo sponsored"><p>{LONG}</p></div>',
    f'<div class="breadcrumb"><a href="/">Home</a> / <a href="/n">News</a></div><div role="dialog" class="popup modal consent"><p>{SHORT}</p></div>',
)
ARTICLES = (
    f"<article data-main><h1>{SHORT}</h1><p>{LONG}</p><p>{SHORT}</p><p>{WORD}</p><p>{MIDDLE}</p><p>{LONG}</p><p>{WORD}</p><p>{MIDDLE}</p></article>",
    f'<main><article class="post" data-main><header><h1>{SHORT}</h1></header><div class="body"><p>{LONG}</p><p>{WORD}</p><h2>{WORD}</h2><ul><li>{SHORT}</li><li>{MIDDLE}</li></ul><p>{MIDDLE}</p></div></article></main>',
    f'<div id="content" class="content main" data-main><h2>{SHORT}</h2><p>{LONG}</p><blockquote>{MIDDLE}</blockquote><p>{MIDDLE}</p><p>{LONG}</p><div class="ad" data-aside>{SHORT}</div><form data-aside><p>{SHORT}</p></form><p>{WORD}</p><p>{SHORT}</p></div>',
    f'<main data-main><section><h1>{SHORT}</h1><p>{LONG}</p><table><tr><td>{SHORT}</td><td>{SHORT}</td></tr></table></section><section><p>{WORD}</p><p>{LONG}</p><pre>{SHORT}</pre></section></main>',
    f'<div class="entry story text article" data-main>{LONG}<div>{LONG}</div><figure><figcaption>{SHORT}</figcaption></figure><aside data-aside><p>{LONG}</p></aside><div class="share social" data-aside><a href="/s">Share</a></div><p>{WORD}</p><p>{MIDDLE}</p></div>',
    f"<div data-main><h1>{SHORT}</h1><p>{MIDDLE}</p><p>{LONG}</p><p>{SHORT}</p><p>{MIDDLE}</p><p>{LONG}</p></div>",
)
BELOW = (
    f"<footer>Copyright. {SHORT}</footer>",
    f'<aside class="sidebar"><h3>More</h3><ul>{LINKS}</ul><p>{LONG}</p></aside><footer id="footer"><p>{MIDDLE}</p></footer>',
    f'<section class="comments" id="comments"><h2>Comments</h2><div class="comment reply"><p>{LONG}</p></div><div class="comment"><p>{MIDDLE}</p></div></section><div class="footer legal"><p>{MIDDLE}</p></div>',
    f'<div class="related recommended widget"><h3>{SHORT}</h3><a href="/1">{SHORT}</a></div><form class="newsletter subscribe signup"><p>{SHORT}</p><label>Mail</label><select><option>One</option></select></form>',
    f'<ol class="commentlist discussion responses"><li>{LONG}</li><li>{SHORT}</li></ol><form id="search"><label>{SHORT}</label></form><div class="disclaimer copyright"><p>{LONG}</p></div>',
)


def labelled_pages() -> Iterator[str]:
    for above, article, below in product(ABOVE, ARTICLES, BELOW):
        yield f"<html><body>{above}{article}{below}</body></html>"
        yield f'<html><body><div class="page wrapper">{above}<div class="row container">{article}</div>{below}</div></body></html>'
