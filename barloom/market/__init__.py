"""The price store: instruments, vendor feeds, price requests, calendars and gap audits."""
