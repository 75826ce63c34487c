"""Account jobs: ``registry`` maintains the user tables, and ``audits`` checks logins, tokens and permissions."""
