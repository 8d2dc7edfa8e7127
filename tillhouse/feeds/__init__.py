"""Definitions of the feeds exposed by a point-of-sale server."""

from tillhouse.feeds import catalog, delivery, finance, servers, staff, stock
from tillhouse.feeds.spec import Feed

FEEDS: dict[str, Feed] = {
    feed.name: feed
    for module in (catalog, delivery, finance, servers, staff, stock)
    for feed in vars(module).values()
    if isinstance(feed, Feed)
}
