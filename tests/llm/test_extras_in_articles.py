"""Parts of a page that are not its article, inside and after the article."""

import pytest

from cadence.llm import main_text

SENTENCE = "Some made up words that are no part of what this page has to say to anyone"
EXTRAS = {
    "aside": f'<aside class="sidebar">{SENTENCE}</aside>', "plain aside": f"<aside><p>{SENTENCE}</p></aside>",
    "advert": f'<div class="advertisement">{SENTENCE}</div>', "banner": f'<div class="banner"><p>{SENTENCE}</p></div>',
    "comment": f'<div class="comment"><p>{SENTENCE}</p></div>', "footer": f"<footer>{SENTENCE}</footer>",
    "menu": f'<nav><ul><li><a href="/">{SENTENCE}</a></li><li><a href="/">Two</a></li></ul></nav>',
    "notice": f'<div class="cookie-notice"><p>{SENTENCE}</p></div>',
    "form": f"<form><label>{SENTENCE}</label><button>Send</button></form>"}


@pytest.mark.parametrize("paragraphs", [2, 8])
@pytest.mark.parametrize("inside", [True, False])
@pytest.mark.parametrize("kind", EXTRAS)
def test_extra_is_left_out(kind, inside, paragraphs):
    """Invented page: each extra stands in the middle of the article or after it."""
    texts = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(paragraphs)]
    body = [f"<p>{t}</p>" for t in texts]
    if inside:
        body.insert(1, EXTRAS[kind])
    page = f"<html><body><article><h1>Title</h1>{''.join(body)}</article>{'' if inside else EXTRAS[kind]}</body></html>"
    assert main_text.default_model().main_text(page) == "\n".join(["Title", *texts])
