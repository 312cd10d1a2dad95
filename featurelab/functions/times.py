"""Times given as seconds since 1970."""

#: The first and the last second of the years 1 to 9999, outside which a timestamp has no ordinary date.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799
