"""Calls to the cursor-paged catalog service. This module runs inside the tasks of a harvest."""

import gzip
import hashlib
import http.client
import json
import random
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count

from bibliomart.schemas import WORK_FIELDS

FIRST_CURSOR = "*"

# The service's limits and the patience of a harvest. A call without any response is retried as well.
MAX_PAGE_SIZE = 200
TIMEOUT_SECONDS = 30
MAX_CALLS = 7
RETRYABLE_STATUSES = (429, 500, 503)
MAX_REDIRECTS = 5

_HEADERS = {"User-Agent": "bibliomart", "Accept-Encoding": "gzip"}

# The outcomes of a slice that are not failures.
SUCCESS_OUTCOMES = ("complete", "paused")


@dataclass(frozen=True)
class Request:
    slice_name: str
    cursor: str
    call_no: int
    page_size: int
    timeout_seconds: float
    fields: tuple[str, ...] = tuple(WORK_FIELDS)


@dataclass(frozen=True)
class Response:
    """Without a ``status``, ``failure`` says why none came: 'timeout' or 'connection'."""

    status: int | None
    body: str | None = None
    failure: str | None = None


Service = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpService:
    """The live service at ``url``. A slice's name is its filter expression; an empty name selects all.

    Each task keeps its connection open from page to page, and opens a new one after a failure. The usual
    proxy variables of the environment apply.
    """

    url: str
    contact: str | None = None
    _connections: dict = field(default_factory=dict, compare=False, repr=False)

    def __call__(self, request: Request) -> Response:
        query = {
            "filter": request.slice_name,
            "cursor": request.cursor,
            "per-page": request.page_size,
            "select": ",".join(request.fields),
            "mailto": self.contact,
        }
        encoded = urllib.parse.urlencode(
            {name: value for name, value in query.items() if value}
        )
        try:
            return self._get(
                f"{self.url}?{encoded}", request.timeout_seconds, MAX_REDIRECTS
            )
        except (OSError, EOFError, http.client.HTTPException) as error:
            while self._connections:
                self._connections.popitem()[1].close()
            return Response(
                None,
                failure="timeout" if isinstance(error, TimeoutError) else "connection",
            )

    def _get(self, url: str, timeout: float, redirects: int) -> Response:
        scheme, host, path, query, _ = urllib.parse.urlsplit(url)
        if (scheme, host) not in self._connections:
            self._connections[scheme, host] = _connect(scheme, host, timeout)
        connection = self._connections[scheme, host]
        connection.request("GET", f"{path or '/'}?{query}", headers=_HEADERS)
        answer = connection.getresponse()
        content = answer.read()
        moved_to = answer.headers.get("Location")
        if answer.status == http.client.OK:
            is_packed = answer.headers.get("Content-Encoding") == "gzip"
            plain = gzip.decompress(content) if is_packed else content
            return Response(answer.status, plain.decode(errors="replace"))
        if answer.status // 100 == 3 and moved_to and redirects:
            return self._get(
                urllib.parse.urljoin(url, moved_to), timeout, redirects - 1
            )
        return Response(answer.status)


def _connect(scheme: str, host: str, timeout: float) -> http.client.HTTPConnection:
    kind = (
        http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
    )
    proxy = (
        None
        if urllib.request.proxy_bypass(host)
        else urllib.request.getproxies().get(scheme)
    )
    connection = kind(
        urllib.parse.urlsplit(proxy).netloc if proxy else host, timeout=timeout
    )
    if proxy:
        connection.set_tunnel(host)
    return connection


@dataclass(frozen=True)
class FetchPolicy:
    """After the n-th failed call a task waits ``base_wait_seconds * 2^(n-1)`` plus up to a second of jitter.

    With ``max_pages``, a longer slice is paused after that many pages, to be taken up by a later harvest.
    """

    page_size: int = MAX_PAGE_SIZE
    timeout_seconds: float = TIMEOUT_SECONDS
    max_calls: int = MAX_CALLS
    base_wait_seconds: float = 1
    max_pages: int | None = None
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"the page size must be between 1 and {MAX_PAGE_SIZE}")
        if self.max_calls < 1:
            raise ValueError("a page takes at least one call")


@dataclass
class FetchResult:
    """What became of one cursor.

    The last fetch of a slice has an ``outcome``. ``resume_cursor`` is where a harvest that stops here would
    have to go on, or None if the slice has no further page.
    """

    slice_name: str
    request_cursor: str
    calls: list[dict] = field(default_factory=list)
    backoff_seconds: int = 0
    fetched_at: datetime | None = None
    body: str | None = None
    records: int = 0
    outcome: str | None = None
    resume_cursor: str | None = None


def paginate_slice(
    service: Service,
    slice_name: str,
    cursor: str,
    policy: FetchPolicy,
    requested: Iterable[bytes] = (),
) -> Iterator[FetchResult]:
    """Fetch a slice page by page, holding one page at a time, until it ends or cannot go on.

    ``requested`` holds the MD5 digests of the cursors that were fetched before, to which a loop may lead back.
    """
    requested = set(requested)
    for pages in count(1):
        fetch = FetchResult(slice_name, cursor)
        requested.add(_hash_cursor(cursor))
        _call_with_retries(service, fetch, policy)
        if fetch.outcome is None:
            cursor = _inspect_page(fetch) or cursor
        if fetch.outcome is None and _hash_cursor(cursor) in requested:
            fetch.outcome = "loop"
        if fetch.outcome is None and pages == policy.max_pages:
            fetch.outcome = "paused"
        if fetch.outcome not in ("complete", "loop"):
            fetch.resume_cursor = cursor
        yield fetch
        if fetch.outcome is not None:
            return


def _hash_cursor(cursor: str) -> bytes:
    return hashlib.md5(cursor.encode(errors="replace"), usedforsecurity=False).digest()


def _call_with_retries(
    service: Service, fetch: FetchResult, policy: FetchPolicy
) -> None:
    for call_no in range(1, policy.max_calls + 1):
        request = Request(
            fetch.slice_name,
            fetch.request_cursor,
            call_no,
            policy.page_size,
            policy.timeout_seconds,
        )
        requested_at = datetime.now(UTC)
        started = time.monotonic()
        response = service(request)
        fetch.calls.append(
            {
                "attempt_no": call_no,
                "requested_at": requested_at,
                "http_status": response.status,
                "failure": response.failure,
                "elapsed_ms": int(1000 * (time.monotonic() - started)),
            }
        )
        if response.status == http.client.OK:
            fetch.fetched_at, fetch.body = datetime.now(UTC), response.body
            return
        if response.status is not None and response.status not in RETRYABLE_STATUSES:
            fetch.outcome = "http_error"
            return
        wait = policy.base_wait_seconds * 2 ** (call_no - 1)
        fetch.backoff_seconds += round(wait)
        if call_no < policy.max_calls:
            policy.sleep(wait + random.random())
    fetch.outcome = "gave_up"


def _inspect_page(fetch: FetchResult) -> str | None:
    """Count a delivered page's records and return its next cursor, or say why the slice ends here."""
    try:
        # ``int`` refuses NaN and Infinity, which Python would otherwise accept although they are not JSON.
        page = json.loads(fetch.body or "", parse_constant=int)
    except (ValueError, RecursionError):
        page = None
    if not isinstance(page, dict):
        fetch.outcome = "bad_body"
        return None
    results = page.get("results")
    meta = page.get("meta")
    fetch.records = len(results) if isinstance(results, list) else 0
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    if not fetch.records or cursor in (None, ""):
        fetch.outcome = "complete"
        return None
    return cursor if isinstance(cursor, str) else json.dumps(cursor)
