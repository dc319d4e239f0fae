"""Brute-force Python reference implementations of the jobs."""

from collections import Counter, defaultdict

from hoptally.functions.text import DELIMITERS, STOP_WORDS


def tokenize(text):
    tokens, token = [], ""
    for character in f"{text.casefold()} ":
        if character.isspace() or character in DELIMITERS:
            tokens.append(token)
            token = ""
        else:
            token += character
    return [word for word in tokens if word and word not in STOP_WORDS]


def word_counts(lines):
    return Counter(word for line in lines for word in tokenize(line))


def top_k_words(counts, k):
    """Return the `k` most frequent words as (rank, word, n) tuples."""
    sorted_counts = sorted((-n, word) for word, n in counts.items())
    return [(rank, word, -n) for rank, (n, word) in enumerate(sorted_counts[:k], 1)]


class Graph:
    def __init__(self, links):
        self.edges = {
            (src, dst) for src, dst in links if src is not None and dst is not None
        }
        self.cities = {city for edge in self.edges for city in edge}
        self._successors = defaultdict(set)
        self._routes = {}
        for src, dst in self.edges:
            self._successors[src].add(dst)

    def routes(self, source):
        """Map each city reachable from `source` to its lexicographically smallest shortest path (a tuple of cities)."""
        if source not in self._routes:
            shortest_paths, frontier = {}, [(source,)]
            while frontier:
                new_paths = [
                    path
                    for path in sorted(frontier)
                    if shortest_paths.setdefault(path[-1], path) is path
                ]
                frontier = [
                    (*path, city)
                    for path in new_paths
                    for city in self._successors[path[-1]]
                ]
            self._routes[source] = shortest_paths
        return self._routes[source]

    def distance(self, source, destination):
        return len(self.routes(source).get(destination, ())) - 1

    def within(self, source, max_hops):
        reachable = {source}
        for _ in range(max_hops):
            reachable = reachable.union(*(self._successors[city] for city in reachable))
        return reachable

    def hubs(self, count):
        return sorted(
            self.cities, key=lambda city: (-len(self._successors[city] - {city}), city)
        )[:count]

    def components(self):
        """Return (city, smallest member, size) for each city's strongly connected component."""
        members_by_city = {
            a: [b for b in self.routes(a) if a in self.routes(b)] for a in self.cities
        }
        return [
            (city, min(members), len(members))
            for city, members in members_by_city.items()
        ]

    def undirected(self):
        return Graph(self.edges | {(dst, src) for src, dst in self.edges})
