"""Curation rules: which hits a feed accepts and how many it keeps.

All rules are plain values handed to the operators, which turn them into
literal expressions, so Spark compiles each pattern once per task.
"""

from __future__ import annotations

from dataclasses import dataclass

# Forum sections whose posts a feed accepts, in the order they are tried.
ALLOWED_SECTIONS = ("interview-question", "study-guide", "general-discussion", "interview-experience")

# Interview keywords; a hit must contain one as a whole word.
INTERVIEW_KEYWORDS = ("onsite", "phone", "screen", "oa", "interview", "experience", "question",
                      "questions")

# Intent terms a post must name, besides an entity, to match a feed's search.
INTENT_TERMS = ("interview", "onsite", "phone", "screen", "OA", "questions")

# Items a run keeps when its feed sets no cap.
DEFAULT_CAP = 40

# The search provider serves results 1..100 in pages of ten; the last page starts at 91.
LAST_PAGE_START = 91


@dataclass(frozen=True)
class FeedRules:
    """Rules shared by every feed of a job.

    ``site`` is the host and path of the forum, ``sections`` the allowed first
    path segments below it, ``keywords`` the whole-word interview terms.
    ``allow_patterns`` are regular expressions of allowed links in place of the site's
    sections. Without any pattern every link that isn't empty is allowed.
    """

    site: str = "forum.example.net/discuss"
    sections: tuple[str, ...] = ALLOWED_SECTIONS
    keywords: tuple[str, ...] = INTERVIEW_KEYWORDS
    intents: tuple[str, ...] = INTENT_TERMS
    default_cap: int = DEFAULT_CAP
    last_page_start: int = LAST_PAGE_START
    allow_patterns: tuple[str, ...] | None = None
