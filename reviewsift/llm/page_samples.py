"""Made-up pages with known main text, to train and test the block labeller.

Every page is drawn from many layouts: semantic elements, named containers,
layout tables or containers whose names say nothing; navigation, notices,
adverts, forms, side columns, related links and reader comments stand around
and inside the article.  The words are invented; only set phrases are real.
"""

from __future__ import annotations

import html
import random

SYLLABLES = "an ar be ci co da de di en er es fo ga ge ha he in is ja ka la le li lo ma me mi na ne no on or pa pe qui ra re ri ro sa se si ta te ti to un ver vi wa ou ch é ü ñ ä".split()

PHRASES = {
    "nav": ["Home", "News", "Sport", "About us", "Contact", "Login", "Search", "Accueil", "Startseite", "Inicio", "Shop", "Blog", "Archive", "Menu", "Kontakt", "Skip to content"],
    "notice": [
        "We use cookies to improve your experience. Accept all", "This site uses cookies.", "Ce site utilise des cookies. Accepter", "Diese Website verwendet Cookies.", "Este sitio utiliza cookies.",
        "Please enable JavaScript.", "Your session has expired.", "You have one free article left this month. Subscribe now.",
    ],
    "form": ["Subscribe to our newsletter", "Enter your email address", "Sign up", "Your name", "Send", "Newsletter abonnieren", "Abonnez-vous", "Search this site", "Password", "Remember me", "Submit"],
    "share": ["Share", "Tweet", "Share on Facebook", "Print", "Email this", "Partager", "Teilen", "Compartir"],
    "related": ["Related articles", "You may also like", "Read more", "Most popular", "Recommended for you", "À lire aussi", "Mehr zum Thema", "Te puede interesar", "Latest posts", "Trending"],
    "comments": ["Comments", "3 comments", "Leave a reply", "Reply", "Commentaires", "Kommentare", "Comentarios", "Report", "says:", "Log in to comment", "2 days ago", "Antworten", "Répondre"],
    "ad": ["Advertisement", "Sponsored", "Anzeige", "Publicité", "Publicidad", "Buy now", "Shop the sale today"],
    "footer": ["© 2021 All rights reserved", "Privacy policy", "Terms of use", "Copyright", "Impressum", "Mentions légales", "Powered by", "Aviso legal", "Cookie settings", "Imprint"],
}
CONTAINERS = {
    "nav": ["nav", "nav class=main-nav", "div class=menu", "div id=navigation", "ul class=navbar", "div class='breadcrumb'", "div role=navigation", "div class=topbar", "div id=menu"],
    "header": ["header", "div id=header", "div class=site-header", "div class=masthead", "header class=banner", "div class=logo", "header id=top"],
    "notice": ["div class=cookie-notice", "div id=cookie-banner", "div class='alert alert-info'", "div class=notice", "div role=alert", "div class=gdpr", "div class=consent", "section class=notification", "div class=message", "div class=paywall", "aside class=notice"],
    "form": ["form", "form class=newsletter", "div class=subscribe", "form id=search", "div class=signup", "form class=login", "fieldset"],
    "share": ["div class=share", "ul class=social", "div class=share-buttons", "div class=social-links"],
    "related": ["div class=related", "aside class=related-posts", "section class=recommended", "div class=more-stories", "ul class=popular", "section class=teaser"],
    "comments": ["div id=comments", "section class=comments", "ol class=comment-list", "div class=comment-thread", "section id=disqus", "div class=responses", "div class=discussion", "div class=reader-comments", "section class=replies"],
    "ad": ["div class=ad", "div class=advert", "div class=advertisement", "div id=ad-top", "aside class=sponsored", "div class=promo", "ins class=ads", "div class=banner-ad", "section class=promotion", "div class=ads", "aside class=advert"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "aside class=widget", "div class=right-column", "div id=secondary", "section class=side", "aside class=sidebar"],
    "footer": ["footer", "div id=footer", "div class=site-footer", "footer class=bottom", "div class=copyright", "div class=legal"],
}
ARTICLES = ["article", "main", "div id=content", "div class=post-content", "section class=story", "div class=entry-content", "div class=article-body", "div itemprop=articleBody", "div class=text", "div class=post", "article class=post", "section class=article", "div id=main"]


class PageSample:
    """One page: ``html``, and ``main``, the blocks of its main text in order."""

    def __init__(self, seed: int) -> None:
        self._rng = random.Random(seed)
        self.main: list[str] = []
        self._plain = self._rng.random() < 0.15
        #: Some pages are full of signs or figures, and still are what they are.
        self._signs = self._rng.choice(["|", "###", "%%%", "&&&", "12", "2,500"]) if self._rng.random() < 0.12 else ""
        self.html = self._page()

    def _word(self) -> str:
        return "".join(self._rng.choices(SYLLABLES, k=self._rng.choice((1, 1, 2, 2, 3, 4))))

    def _prose(self, low: int, high: int) -> str:
        sentences = []
        for _ in range(self._rng.randint(low, high)):
            words = [self._word() for _ in range(self._rng.choice((1, 4, 8, 12, 20)))]
            if self._signs:
                words.insert(self._rng.randint(0, len(words)), self._signs)
            sentences.append(" ".join(words).capitalize() + self._rng.choice([".", ".", ".", ".", "?", "!", "." + self._signs]))
        return " ".join(sentences)

    def _title(self) -> str:
        return " ".join(self._word() for _ in range(self._rng.randint(2, 10))).capitalize() + self._rng.choice(["", "", ".", "?"])

    def _links(self, kind: str, n: int) -> str:
        texts = [self._rng.choice(PHRASES[kind]) if self._rng.random() < 0.4 else self._title() if kind == "related" else self._word() for _ in range(n)]
        links = [f'<a href="/{self._word()}">{html.escape(text)}</a>' for text in texts]
        return self._rng.choice([lambda: "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>", lambda: " | ".join(links), lambda: "".join(f"<div>{link}</div>" for link in links)])()

    def _inside(self, kind: str, content: str) -> str:
        element = f"div class=x{self._rng.randint(1, 99)}" if self._plain else self._rng.choice(CONTAINERS[kind])
        return f"<{element}>{content}</{element.split()[0]}>"

    def _around(self, kind: str) -> str:
        """A part of the page that is not main text."""
        rng, phrase = self._rng, lambda kind: f"<{(tag := rng.choice(['p', 'div', 'h3', 'h4', 'span']))}>{html.escape(rng.choice(PHRASES[kind]))}</{tag}>"
        wordy = not self._plain and rng.random() < 0.6
        prose = lambda low, high: rng.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(self._prose(low, high))
        if kind == "nav":
            content = self._links("nav", rng.randint(3, 12))
        elif kind == "header":
            content = f"<a href=/>{self._title()}</a>" + (prose(1, 1) if wordy else "")
        elif kind == "comments":
            body = "".join(
                f"<{(tag := rng.choice(['li', 'div class=comment', 'article class=comment', 'div']))}><b>{self._word()}</b> {rng.choice(['', '<span>2 days ago</span>'])}<p>{self._prose(1, 5)}</p>{rng.choice(['', '<a href=#>Reply</a>'])}</{tag.split()[0]}>"
                for _ in range(rng.randint(1, 6))
            )
            content = (phrase("comments") if self._plain or rng.random() < 0.7 else "") + body
        elif kind == "form":
            content = phrase("form") + f"<label>{rng.choice(PHRASES['form'])}</label><input name=q><button>{rng.choice(PHRASES['form'])}</button>" + (prose(1, 2) if wordy else "")
        elif kind == "related":
            content = phrase("related") + self._links("related", rng.randint(2, 6))
        elif kind == "share":
            content = self._links("share", rng.randint(2, 5))
        elif kind == "sidebar":
            content = phrase("related") + (prose(1, 4) if wordy else "") + self._links("related", rng.randint(1, 5))
        elif kind == "footer":
            content = phrase("footer") + (f"&copy; {self._word()}.example &middot; {self._prose(1, 3)}" if wordy else "") + (self._links("footer", 3) if rng.random() < 0.5 else "")
        else:
            content = (prose(1, 3) if wordy else phrase(kind)) + (phrase(kind) if wordy and rng.random() < 0.3 else "")
        return self._inside(kind, content)

    def _keep(self, text: str) -> str:
        self.main.append(text)
        return html.escape(text, quote=self._rng.random() < 0.5)

    def _part(self) -> str:
        """One or more blocks of main text."""
        rng = self._rng
        kind = rng.random()
        if kind < 0.62:
            text = self._keep(self._prose(1, rng.choice((1, 3, 8))))
            words = text.split(" ")
            if rng.random() < 0.2:
                words[0] = rng.choice(["<b>{}</b>", "<a href=/x>{}</a>", "<em>{}</em>", "<b>{}"]).format(words[0])
            return rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "<p>{}<br>"]).format(" ".join(words))
        if kind < 0.74:
            tag = rng.choice(["h2", "h3"])
            return f"<{tag}>{self._keep(self._title())}</{tag}>"
        if kind < 0.84:
            return "<ul>" + "".join(f"<li>{self._keep(self._prose(1, 1))}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        if kind < 0.9:
            return f"<blockquote><p>{self._keep(self._prose(1, 3))}</p></blockquote>"
        if kind < 0.95:
            return "<table>" + "".join(f"<tr><td>{self._keep(self._title())}</td><td>{self._keep(self._title())}</td></tr>" for _ in range(2)) + "</table>"
        return f"<figure><img src=/i.png><figcaption>{self._keep(self._title())}</figcaption></figure>"

    def _page(self) -> str:
        rng = self._rng
        draw = lambda kinds, share: "".join(self._around(kind) for kind in kinds if rng.random() < share)
        before = ["notice", "header", "nav", "ad", "sidebar", "form"]
        if rng.random() < 0.3:
            rng.shuffle(before)
        page = f"<!DOCTYPE html><html><head><title>{self._title()}</title><style>p{{margin:0}}</style></head><body>" + draw(before, 0.5)
        title = f"<h1>{self._keep(self._title())}</h1>"
        title = f"<header>{title}</header>" if rng.random() < 0.15 else title
        body = [self._part() for _ in range(rng.choice((1, 2, 4, 8, 15)))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            body.insert(rng.randint(0, len(body)), self._around(rng.choice(["ad", "related", "form", "share", "notice"])))
        after = draw(["comments"], 0.25)
        element = f"div class=x{rng.randint(1, 99)}" if self._plain else rng.choice(ARTICLES)
        if rng.random() < 0.15:
            page += f"<table><tr><td>{self._links('nav', 4)}</td><td>"
        page += f"<{element}>{title}{''.join(body)}{after}</{element.split()[0]}>"
        return page + draw(["share", "related", "comments", "sidebar", "ad", "form", "notice", "nav", "footer"], 0.4) + rng.choice(["</body></html>", ""])
