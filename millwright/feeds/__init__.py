"""Feed definitions: row validation rules and mappings to the fact and unified schemas."""

from millwright.feeds import compressors, machines, pumps, trucks

# Listed in load order, which determines how equipment keys are assigned.
ALL_FEEDS = (machines.FEED, trucks.FEED, compressors.FEED, pumps.FEED)
