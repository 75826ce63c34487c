from __future__ import annotations

from datetime import timedelta
from types import SimpleNamespace

from tests.serial.reading import nullify_unless, pick, strip


def blog_signup_admission(data):
    accounts = data.rows("accounts")
    usernames = {account.username for account in accounts}
    emails = {account.email for account in accounts}
    for signup in data.log("auth_events", "signup"):
        username = strip(signup.username)
        email = strip(signup.email)
        is_admin = False
        if not (username and email and signup.password_given):
            outcome = "missing_field"
        elif not signup.confirm_ok:
            outcome = "mismatch"
        elif username in usernames or email in emails:
            outcome = "taken"
        else:
            outcome, is_admin = "accepted", not usernames
            usernames.add(username)
            emails.add(email)
        yield {
            "seq": signup.seq,
            "username": username,
            "email": email,
            "outcome": outcome,
            "is_admin": is_admin,
        }


class AuthService:
    """In-memory model of the shop's accounts, with one handler method per event type."""

    def __init__(self, data, last_id=0):
        self.users = {account.username: account for account in data.rows("accounts")}
        self.admins = {
            user.user_id: name
            for name, user in self.users.items()
            if user.role == "admin"
        }
        self.sessions = {}
        self.resets = {}
        self.last_id = last_id

    def signup(self, event):
        if event.username is None:
            return "invalid"
        if event.role == "admin" and event.actor_id not in (None, *self.admins):
            return "denied"
        if event.username in self.users:
            return "taken"
        self.last_id += 1
        self.users[event.username] = SimpleNamespace(
            **pick(event, "username role"),
            user_id=self.last_id,
            active=True,
            failed_attempts=0,
            locked_until=None,
        )
        return "registered"

    def delete_user(self, event):
        if (
            event.actor_id not in self.admins
            or self.admins[event.actor_id] == event.username
        ):
            return "denied"
        return "deleted" if self.users.pop(event.username, None) else "absent"

    def login(self, event):
        user = self.users.get(event.username)
        if not user or user.active is False:
            return "invalid"
        user.failed_attempts = user.failed_attempts or 0
        if user.locked_until and event.ts < user.locked_until:
            return "locked"
        if event.password_ok:
            reset_lockout(user)
            self.open_session(event, user)
            return "success"
        user.failed_attempts += 1
        if user.failed_attempts >= 5:
            user.failed_attempts, user.locked_until = 0, event.ts + timedelta(
                minutes=15
            )
        return "failed"

    def open_session(self, event, user):
        if event.token_id is not None:
            self.sessions.setdefault(
                event.token_id, SimpleNamespace(user=user, seq=event.seq, is_open=True)
            )

    def logout(self, event):
        if event.token_id in self.sessions:
            self.sessions[event.token_id].is_open = False

    def request(self, event):
        session = self.sessions.get(event.token_id)
        if not session or not session.is_open:
            return "expired"
        return (
            "ok"
            if self.users.get(session.user.username) is session.user
            else "user_deleted"
        )

    def unlock(self, event):
        if event.actor_id in self.admins and event.username in self.users:
            reset_lockout(self.users[event.username])

    def reset_request(self, event):
        if event.token_id is not None:
            token = SimpleNamespace(
                user=self.users.get(event.username), ts=event.ts, used=False
            )
            self.resets.setdefault(event.token_id, token)

    def reset_use(self, event):
        token = self.resets.get(event.token_id)
        if not token or not token.user:
            return "unknown"
        if token.used:
            return "used"
        if event.ts > token.ts + timedelta(minutes=30):
            return "expired"
        token.used = True
        reset_lockout(token.user)
        return "accepted"

    def serve(self, data, *event_types):
        for event in data.log("auth_events", *event_types):
            yield event, getattr(self, event.kind)(event)


class LiveRoleAuthService(AuthService):
    """AuthService variant that refreshes admin privileges after each signup or account deletion."""

    def signup(self, event):
        return self._with_admins_updated(super().signup(event))

    def delete_user(self, event):
        return self._with_admins_updated(super().delete_user(event))

    def _with_admins_updated(self, outcome):
        self.admins = {
            user.user_id: name
            for name, user in self.users.items()
            if user.role == "admin"
        }
        return outcome


class TokenAuthService(AuthService):
    """AuthService variant that identifies the caller by session token only."""

    def open_session(self, event, user):
        if event.session_token is not None:
            self.sessions[event.session_token] = user

    def admit(self, event):
        session_user = self.sessions.get(event.session_token)
        caller = (
            session_user
            if session_user and self.users.get(session_user.username) is session_user
            else None
        )
        allowed = bool(self.allows(event, caller, self.users.get(event.username)))
        return pick(
            event, "seq kind", caller=caller and caller.username, allowed=allowed
        )

    def allows(self, event, caller, named):
        is_admin = caller and caller.role == "admin"
        match event.kind:
            case "login":
                return self.login(event) == "success"
            case "signup":
                setup_event = SimpleNamespace(**vars(event), actor_id=None)
                return (
                    event.role != "admin" or is_admin or not caller
                ) and self.signup(setup_event) == "registered"
            case "reset_use":
                reset_event = self.resets.get(event.reset_token)
                if not (
                    reset_event
                    and reset_event.username in self.users
                    and event.ts <= reset_event.ts + timedelta(minutes=30)
                ):
                    return False
                reset_lockout(self.users[self.resets.pop(event.reset_token).username])
            case "reset_request" if named:
                if event.reset_token is not None:
                    self.resets[event.reset_token] = event
            case "unlock" if named and is_admin:
                reset_lockout(named)
            case "delete_user" if is_admin and named is not caller:
                self.users.pop(event.username, None)
            case "reset_request" | "unlock" | "delete_user":
                return False
            case "logout":
                self.sessions.pop(event.session_token, None)
            case "add" | "remove" | "checkout":
                return caller
            case event_type:
                return is_admin or event_type in (
                    "restock",
                    "register_method",
                    "remove_method",
                )
        return True


def shop_access_replay(data):
    return map(TokenAuthService(data).admit, data.log("shop_requests"))


def reset_lockout(user):
    user.failed_attempts, user.locked_until = 0, None


def shop_user_registry(data):
    for event, outcome in AuthService(data).serve(data, "signup", "delete_user"):
        yield pick(event, "seq kind username", outcome=outcome)


def replay_logins(data):
    auth_service = AuthService(data)
    for event, outcome in auth_service.serve(
        data, "login", "unlock", "reset_request", "reset_use"
    ):
        if event.kind == "login":
            yield event, outcome, auth_service.users.get(event.username)


def login_lockout_replay(data):
    for event, outcome, user in replay_logins(data):
        state = {
            name: getattr(user, name, None)
            for name in ("failed_attempts", "locked_until")
        }
        yield pick(event, "seq username", outcome=outcome) | nullify_unless(
            state, outcome != "invalid"
        )


def stream_login_lockout(data):
    for event, outcome, user in replay_logins(data):
        if outcome == "failed" and user.locked_until and user.locked_until > event.ts:
            yield {"seq": event.seq} | pick(user, "user_id username locked_until")


def reset_token_audit(data):
    auth_service = AuthService(data)
    for event, outcome in auth_service.serve(data, "reset_request", "reset_use"):
        if event.kind == "reset_use":
            user_id = (
                None
                if outcome == "unknown"
                else auth_service.resets[event.token_id].user.user_id
            )
            yield pick(event, "seq token_id", outcome=outcome, user_id=user_id)


def session_audit(data):
    auth_service = AuthService(data)
    active_users = {
        name: user
        for name, user in auth_service.users.items()
        if user.active is not False
    }
    for event in data.log("auth_events", "login", "logout", "delete_user", "request"):
        if event.kind == "request":
            outcome = auth_service.request(event)
            session = auth_service.sessions.get(event.token_id)
            session_fields = {
                "user_id": session and session.user.user_id,
                "login_seq": session and session.seq,
            }
            yield pick(event, "seq token_id", outcome=outcome) | nullify_unless(
                session_fields, outcome != "expired"
            )
        elif event.kind != "login":
            getattr(auth_service, event.kind)(event)
        elif event.password_ok and event.username in active_users:
            auth_service.open_session(event, active_users[event.username])
