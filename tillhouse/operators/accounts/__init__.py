"""Accounts: sign-ups, logins, tokens and permissions.

These operators audit logged requests. They never handle passwords or issue tokens: the result of
the password check and the token sent with each request are columns in the log.
"""
