"""Synthetic websites in several layouts, with the expected article text for each page."""

from __future__ import annotations

from html import escape
from random import Random

from tests.llm.corpus import prose

COOKIE_NOTICE = "We use cookies to improve your visit. By staying on this site you agree to all of them."

# The page template and reader comment template for each layout.
SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
        "</header>{first}<aside>{teaser}</aside>{rest}<footer>{links}</footer></article>"
        "<section id=comments><h2>Comments</h2>{comments}</section></main>"
        "<footer>{notice}</footer>",
        "<article><h3>{name}</h3><p>{text}</p></article>",
    ),
    "classes": (
        '<form><div class="page has-sidebar"><div class="cookieBar">{notice}</div>{menu}'
        '<div class="post post-{id}"><h1>{title}</h1><div class="entry">{first}'
        '<div class="ad-slot">{teaser}</div>{rest}</div></div><div class="comment-list">{comments}'
        '</div><div class="sidebar"><p>{teaser}</p>{links}</div></div></form>',
        '<div class="comment"><b>{name}</b><p>{text}</p></div>',
    ),
    "opaque": (
        '<div class="qa">{menu}</div>{maybe}<div class="qb"><div class="qc"><h1>{title}</h1>{first}'
        '<div class="qd">{advert}</div>{rest}<p class="qe">{notice}</p></div><div class="qf">'
        '<h3>Your say</h3>{comments}</div></div><div class="qg"><p>{teaser}</p>{links}</div>',
        '<div class="qh"><div class="qi">{name}</div><p>{text}</p></div>',
    ),
    "bare": (
        "<div>{menu}</div>{maybe}<div><h1>{title}</h1>{first}{rest}</div><div>{comments}</div>"
        "<div><p>{notice}</p><p>Imprint</p></div>",
        "<div><h4>{name}</h4><p>{text}</p></div>",
    ),
    "split": (
        '<div class="ka">{menu}</div><div class="kb"><div class="kc"><h1>{title}</h1></div>'
        '<div class="kd">{first}{rest}</div><ol class="ke">{comments}</ol></div>'
        '<div class="kf">{advert}</div>',
        "<li><cite>{name}</cite><p>{text}</p>",
    ),
    "appended": (
        '<div class="ua">{menu}</div><div class="ub"><h2>{title}</h2>{first}{rest}<div class="uc">'
        '{comments}</div></div><div class="ud">{notice}</div>',
        "<p><b>{name}</b> {text}</p>",
    ),
    "sections": (
        '{menu}<div id="va"><h1>{title}</h1><section>{first}</section><div class="vb">{advert}'
        '</div><section>{rest}</section></div><div id="vc">{comments}</div>',
        '<div class="vd"><span>{name}</span><p>{text}</p></div>',
    ),
    "columns": (
        '<div class="ca">{menu}</div><div class="cb"><div class="cc"><h3>More</h3><p>{teaser}</p>'
        '{links}</div><div class="cd"><h1>{title}</h1><div class="ce">{first}{rest}</div>'
        '<div class="cf">{comments}</div></div></div><div class="cg">{notice}</div>',
        '<div class="ch"><p>{name}</p><div>{text}</div></div>',
    ),
    "inside": (
        '<div class="ia"><h1>The Site</h1>{menu}</div><article><h2>{title}</h2>{first}{rest}'
        '<div class="ib">{comments}</div></article><div class="ic">{advert}</div>',
        '<div class="id"><h4>{name}</h4><p>{text}</p></div>',
    ),
    "flat": (
        '{menu}{maybe}<h1>{title}</h1>{first}{rest}<div class="fa">{comments}</div>'
        '<div class="fb">{notice}</div>',
        "<div><b>{name}</b><p>{text}</p></div>",
    ),
    "tables": (
        "<TABLE><TR><TD colspan=2>{notice}<TR><TD width=90>{menu}<TD><H1>{title}</H1>{first}{rest}"
        "<TR><TD>{advert}</TABLE>",
        "",
    ),
}


def _random_line(rng, n_words):
    return " ".join(prose(rng.random(), n_words).split())


def _render_links(names):
    return f"<ul>{''.join(f'<li><a href=/{n}>{name}</a>' for n, name in enumerate(names))}</ul>"


def _random_article_block(rng, is_paragraph=False):
    """Return a random block of article HTML and its expected text lines."""
    long = _random_line(rng, 40)
    medium = _random_line(rng, 25)
    short = _random_line(rng, 4)
    blocks = [
        (
            f"<p>{long}\n  <a href='/x?a>b'>{short}</a> <b>&lt;&eacute;&#33;</b>",
            [f"{long} {short} <é!"],
        ),
        (f"<p>{escape(long)}</p>", [long]),
        (f"<h2>{short}</h2><p>{long}</p>", [short, long]),
        (f"<ul><li>{short}<li>{medium}</ul>", [short, medium]),
        (f"<blockquote><p>{medium}</p></blockquote>", [medium]),
        (f"<ol><li>{short}<ul><li>{medium}</ul><li>{long}</ol>", [short, medium, long]),
        (f"<table><tr><td>{short}<td>{medium}</table>", [short, medium]),
    ]
    return rng.choice(blocks[:2] if is_paragraph else blocks[:2] * 3 + blocks)


def generate_page(layout, page_number):
    """Generate a page and return its URL, HTML and expected article text."""
    rng, (page_template, comment_template) = (
        Random(f"{layout}{page_number}"),
        SITE_TEMPLATES[layout],
    )
    title = _random_line(rng, 6)
    first_block = _random_article_block(rng, is_paragraph=True)
    other_blocks = [_random_article_block(rng) for _ in range(rng.randrange(7))]
    comments = [
        {"name": _random_line(rng, 2), "text": _random_line(rng, 45)}
        for _ in range(rng.randrange(6))
    ]
    body = page_template.format(
        id=page_number,
        title=title,
        first=first_block[0],
        rest="".join(markup for markup, _ in other_blocks),
        comments="".join(comment_template.format(**comment) for comment in comments),
        menu=_render_links(["Home", "News", "About"]),
        links=_render_links(_random_line(rng, 7) for _ in range(4)),
        teaser=_random_line(rng, 30),
        advert=_random_line(Random(rng.randrange(3)), 20),
        notice=COOKIE_NOTICE,
        maybe=rng.choice(["", f"<div>{COOKIE_NOTICE}</div>"]),
    )
    head = (
        f"<title>{title}</title><script>document.write('<p>{page_number}</p>')</script>"
    )
    lines = [
        title,
        *(
            line
            for _, block_lines in [first_block, *other_blocks]
            for line in block_lines
        ),
    ]
    html = f"<!DOCTYPE html><html><head>{head}</head><body>{body}"
    return f"https://{layout}.example/{page_number}", html, "\n".join(lines)
