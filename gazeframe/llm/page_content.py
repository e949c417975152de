"""Score the containers of an HTML page and extract text from the selected ones."""

from collections.abc import Collection, Iterable, Sequence

from gazeframe.llm.page_outline import TextBlock, PageOutline

# Fraction of each direct child's score that is added to its parent container.
_CHILD_SCORE_WEIGHT = 0.6


def _non_link_length(block: TextBlock) -> int:
    return len(block.text) - block.n_linked


class ScoredPage(PageOutline):
    """A page outline that scores each container by its own non-link text length plus its children's weighted scores.

    Boilerplate containers and their descendants score zero. Boilerplate includes headers outside an article, and
    articles without a headline nested in one that has its own paragraphs, which is how HTML marks up comments.
    """

    def __init__(self, html: str):
        super().__init__(html)
        n_containers = len(self.containers)
        self._own = [0] * n_containers
        self._article = [0] * n_containers
        for block in self.blocks:
            self._own[block.container] += _non_link_length(block)
        boilerplate = set()
        for i, (parent, _, element) in enumerate(self.containers):
            self._article[i] = i if element.is_article else self._article[parent]
            if element.is_furniture or (element.is_header and not self._article[i]):
                boilerplate.add(i)
        headline_ancestors = self._around(
            block.container for block in self.blocks if block.tag == "h1"
        )
        boilerplate -= self._wrappers(headline_ancestors)
        self._is_furniture = self._inside(boilerplate)
        if comments := self._replies() - headline_ancestors:
            self._is_furniture = self._inside(boilerplate | comments)

        self.scores = [
            0.0 if is_boilerplate else text_length
            for text_length, is_boilerplate in zip(self._own, self._is_furniture)
        ]
        for i in range(n_containers - 1, 0, -1):
            self.scores[self.containers[i].parent] += (
                _CHILD_SCORE_WEIGHT * self.scores[i]
            )

    def _around(self, containers: Iterable[int]) -> set[int]:
        """Return the given containers and all their ancestors."""
        ancestors = set()
        for i in containers:
            while i not in ancestors:
                ancestors.add(i)
                i = self.containers[i].parent
        return ancestors

    def _inside(self, roots: Collection[int]) -> list[bool]:
        """Return whether each container is one of ``roots`` or a descendant of one."""
        in_subtree = [False] * len(self.containers)
        for i, container in enumerate(self.containers):
            in_subtree[i] = in_subtree[container.parent] or i in roots
        return in_subtree

    def _wrappers(self, headline_ancestors: set[int]) -> set[int]:
        """Return the containers that wrap the article, even if their names suggest boilerplate.

        A wrapper contains the page's main element, or the headline and most of the text. Some sites wrap the whole
        page in one form, so for forms a descendant with a content-like name can substitute for the headline.
        """
        subtree_lengths = self._own.copy()
        elements = [container.element for container in self.containers]
        for i in range(len(subtree_lengths) - 1, 0, -1):
            subtree_lengths[self.containers[i].parent] += subtree_lengths[i]
        content_ancestors = self._around(
            i for i, element in enumerate(elements) if element.is_content
        )
        candidates = {
            i for i in content_ancestors if elements[i].step.startswith("form")
        }
        candidates |= {
            i for i in headline_ancestors if not elements[i].step.startswith("header")
        }
        main_ancestors = self._around(
            i for i, element in enumerate(elements) if element.is_main
        )
        return main_ancestors | {
            i for i in candidates if 2 * subtree_lengths[i] > subtree_lengths[0]
        }

    def _replies(self) -> set[int]:
        """Return the articles nested directly in an article that has its own paragraphs."""
        paragraph_containers = (
            block.container for block in self.blocks if block.tag == "p"
        )
        articles_with_paragraphs = {
            self._article[i] for i in paragraph_containers if not self._is_furniture[i]
        } - {0}
        return {
            i
            for i in set(self._article)
            if i
            and self._article[self.containers[i].parent] in articles_with_paragraphs
        }

    def candidates(self) -> list[int]:
        """Return the containers that are not boilerplate."""
        return [
            i
            for i, is_boilerplate in enumerate(self._is_furniture)
            if not is_boilerplate
        ]

    def best(self) -> int | None:
        """Return the main content container based on this page alone, or None if the page has no text.

        Take the first container with the highest score and expand to its enclosing article. If there is none, move
        up through its ancestors for as long as they have text of their own.
        """
        best_index = max(range(len(self.scores)), key=self.scores.__getitem__)
        if not self.scores[best_index]:
            return None
        if self._article[best_index]:
            return self._article[best_index]
        while (parent := self.containers[best_index].parent) and self._own[parent]:
            best_index = parent
        return best_index

    def on_path(self, path: int) -> list[int]:
        """Return the containers with this path, best first. A bare ``div`` or ``td`` is too generic, so gives only the best."""
        matches = sorted(
            (i for i in self.candidates() if self.containers[i].path == path),
            key=lambda i: -self.scores[i],
        )
        return (
            matches[:1]
            if matches and self.containers[matches[0]].element.step in ("div", "td")
            else matches
        )

    def blocks_in(
        self, selected: Sequence[int], without_paths: Collection[int] = ()
    ) -> list[TextBlock]:
        """Return the selected containers' blocks in page order, excluding boilerplate, ``without_paths`` and menus.

        Menus not identifiable by name are detected as two or more consecutive non-heading blocks that are mostly links.
        """
        is_included = [False] * len(self.containers)
        for i in selected:
            is_included[i] = True
        for i, (parent, path, _) in enumerate(self.containers):
            is_included[i] |= (
                is_included[parent]
                and not self._is_furniture[i]
                and path not in without_paths
            )
        blocks = [block for block in self.blocks if is_included[block.container]]
        is_link = [
            False,
            *(
                4 * _non_link_length(b) < b.n_linked and not b.tag[1:].isdigit()
                for b in blocks
            ),
            False,
        ]
        return [
            b
            for i, b in enumerate(blocks)
            if not (is_link[i + 1] and (is_link[i] or is_link[i + 2]))
        ]
