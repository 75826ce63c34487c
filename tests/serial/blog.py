from __future__ import annotations

import re
from datetime import datetime
from functools import cache
from types import SimpleNamespace

from tests.serial.accounts import blog_signup_admission
from tests.serial.reading import parse_iso_time, pick, strip

POST_FIELDS = """
    post_id title content author author_id status scheduled_for is_deleted
    created_at updated_at published_at views category"""


def form_tags(form):
    return {tag.strip().lower() for tag in (form.tags or "").split(",")} - {""}


def get_form_error(form):
    schedule = strip(form.scheduled_for)
    if not strip(form.title) or not strip(form.content):
        return "missing_text"
    if schedule and not (
        re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d)?)?", schedule)
        and parse_iso_time(schedule)
    ):
        return "bad_schedule"
    return None


def age(post):
    return post.created_at is None, datetime.max - (post.created_at or datetime.max)


class Blog:
    """In-memory model of the blog's users and posts, with one handler per request kind."""

    def __init__(self, data):
        self.users = {user.user_id: user for user in data.rows("accounts")}
        self.posts = {post.post_id: post for post in data.rows("blog_posts")}
        for post in self.posts.values():
            vars(post).update(edits=0, edit_seq=None, comments=0)

    def may_change(self, request):
        user = self.users.get(request.user_id)
        post = self.posts.get(request.post_id)
        return (
            user and post and (user.role == "admin" or post.author_id == user.user_id)
        )

    def fill(self, post, form):
        post.title, post.content, post.updated_at = (
            strip(form.title),
            strip(form.content),
            form.ts,
        )
        post.author = (
            strip(form.author) or post.author or self.users[form.user_id].username
        )
        post.status = post.status if form.status is None else form.status
        post.scheduled_for, post.category = (
            parse_iso_time(strip(form.scheduled_for)),
            strip(form.category) or None,
        )
        post.tags = form_tags(form)
        if post.status == "published" and (post.scheduled_for or form.ts) <= form.ts:
            post.published_at = post.published_at or form.ts

    def draft(self, form):
        error = get_form_error(form) if form.user_id in self.users else "denied"
        post = SimpleNamespace(**dict.fromkeys(POST_FIELDS.split()))
        if not error:
            vars(post).update(
                author_id=form.user_id,
                status="published",
                is_deleted=False,
                created_at=form.ts,
                views=0,
                comments=0,
            )
            self.fill(post, form)
        return error or "created", post

    def create(self, form):
        outcome, post = self.draft(form)
        if outcome == "created":
            post.post_id = max(self.posts, default=0) + 1
            self.posts[post.post_id] = post

    def edit(self, form):
        if self.may_change(form) and not get_form_error(form):
            post = self.posts[form.post_id]
            post.edits, post.edit_seq = getattr(post, "edits", 0) + 1, form.seq
            self.fill(post, form)

    def delete(self, request):
        if self.may_change(request) and not self.posts[request.post_id].is_deleted:
            vars(self.posts[request.post_id]).update(
                is_deleted=True, updated_at=request.ts
            )

    def view(self, request):
        post = self.posts.get(request.post_id)
        if post and post.is_deleted is False:
            post.views, post.updated_at = (post.views or 0) + 1, request.ts
            post.comments += request.kind == "comment" and bool(strip(request.content))

    comment = view

    def signup(self, accepted_signup):
        user_id = max(self.users, default=0) + 1
        self.users[user_id] = SimpleNamespace(
            user_id=user_id,
            username=accepted_signup.username,
            role="admin" if accepted_signup.is_admin else None,
        )

    def serve(self, requests):
        for request in requests:
            getattr(self, request.kind)(request)
        return self.posts.values()


def post_create_ingest(data):
    blog = Blog(data)
    for form in data.log("blog_requests", "create"):
        outcome, post = blog.draft(form)
        fields = pick(
            post,
            "title content author author_id status scheduled_for category created_at published_at",
        )
        yield {"seq": form.seq, "outcome": outcome} | fields


def post_edit_merge(data):
    for post in Blog(data).serve(data.log("blog_requests", "edit")):
        yield pick(
            post,
            "post_id title content author status scheduled_for category updated_at published_at edits",
        )


def post_tags_replace(data):
    for post in Blog(data).serve(data.log("blog_requests", "edit")):
        yield from (
            {"post_id": post.post_id, "tag": tag, "edit_seq": post.edit_seq}
            for tag in set(post.tags or []) - {None}
        )


def taxonomy_upsert(data):
    blog = Blog(data)
    existing_names = {
        "category": {post.category for post in blog.posts.values()},
        "tag": {tag for post in blog.posts.values() for tag in post.tags or []},
    }
    taxonomy = {
        dimension: dict.fromkeys(sorted(names - {None}))
        for dimension, names in existing_names.items()
    }
    for form in data.log("blog_requests", "create", "edit"):
        if not get_form_error(form) and (
            form.user_id in blog.users
            if form.kind == "create"
            else blog.may_change(form)
        ):
            for dimension, submitted_names in (
                ("category", {strip(form.category)} - {""}),
                ("tag", form_tags(form)),
            ):
                for name in sorted(submitted_names):
                    taxonomy[dimension].setdefault(name, form.seq)
    for dimension, first_seq_by_name in taxonomy.items():
        for name_id, (name, first_seq) in enumerate(first_seq_by_name.items(), 1):
            yield {
                "dimension": dimension,
                "name": name,
                "first_seq": first_seq,
                "name_id": name_id,
            }


def blog_site_replay(data):
    signups = [
        SimpleNamespace(kind="signup", **row)
        for row in blog_signup_admission(data)
        if row["outcome"] == "accepted"
    ]
    requests = data.log("blog_requests", "create", "edit", "delete", "view", "comment")
    for post in Blog(data).serve(
        sorted(requests + signups, key=lambda request: request.seq)
    ):
        yield pick(
            post,
            POST_FIELDS,
            tags=", ".join(sorted(set(post.tags or []) - {None})),
            comments=post.comments,
        )


def legacy_blog_replay(data):
    posts = {
        post.post_id: SimpleNamespace(**vars(post), create_seq=None)
        for post in data.rows("blog_posts")
    }
    new_posts = []
    for request in data.log("blog_requests", "create", "edit", "delete"):
        author = "Admin" if request.author is None else request.author
        fields = pick(request, "title content", author=author, updated_at=request.ts)
        if request.kind == "delete":
            posts.pop(request.post_id, None)
        elif request.title and request.content and request.kind == "create":
            new_posts.append(
                SimpleNamespace(
                    **fields,
                    post_id=None,
                    create_seq=request.seq,
                    created_at=request.ts,
                )
            )
        elif request.title and request.content and request.post_id in posts:
            vars(posts[request.post_id]).update(fields)
    for position, post in enumerate(
        sorted([posts[post_id] for post_id in sorted(posts)] + new_posts, key=age), 1
    ):
        yield {"position": position} | pick(
            post, "post_id create_seq title content author created_at updated_at"
        )


def is_visible(post, now):
    is_due = post.status == "draft" and (post.scheduled_for or datetime.max) <= now
    return post.is_deleted is False and (post.status == "published" or is_due)


def sort_newest_first(posts):
    return sorted(posts, key=lambda post: (age(post), post.post_id))


@cache
def mentions(text, term):
    pattern = "".join(
        {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in term
    )
    return bool(re.search(pattern, text, re.ASCII | re.IGNORECASE | re.DOTALL))


def matching_ids(posts, term):
    return [
        str(post.post_id)
        for post in posts
        if mentions(post.title, term) or mentions(post.content, term)
    ]


def blog_feed_replay(data):
    blog = Blog(data)
    for request in data.log("blog_requests", "create", "edit", "delete", "feed"):
        if request.kind != "feed":
            blog.serve([request])
            continue
        visible_posts = sort_newest_first(
            post for post in blog.posts.values() if is_visible(post, request.ts)
        )
        matches = matching_ids(visible_posts, strip(request.term))
        page = max(request.page or 1, 1)
        yield pick(
            request,
            "seq",
            page=page,
            total=len(matches),
            post_ids=",".join(matches[5 * page - 5 : 5 * page]),
        )


def blog_dashboard_replay(data):
    blog = Blog(data)
    for request in data.log(
        "blog_requests", "create", "edit", "delete", "view", "comment", "dashboard"
    ):
        if request.kind != "dashboard":
            blog.serve([request])
        elif (
            request.user_id in blog.users
            and blog.users[request.user_id].role == "admin"
        ):
            posts = blog.posts.values()
            active_posts = sort_newest_first(
                post for post in posts if post.is_deleted is False
            )
            views, comments = (
                sum(getattr(post, name) or 0 for post in posts)
                for name in ("views", "comments")
            )
            totals = {
                "total_posts": len(active_posts),
                "total_views": views,
                "total_comments": comments,
            }
            for position, post in enumerate(active_posts[:10], 1):
                post_fields = pick(post, "post_id title status views comments")
                yield pick(request, "seq", position=position, **post_fields, **totals)


def blog_search_requests(data):
    posts = sort_newest_first(
        post
        for post in data.rows("blog_posts")
        if is_visible(post, datetime(2025, 1, 1))
    )
    for request in data.log("blog_requests", "feed"):
        matches = matching_ids(posts, strip(request.term))
        page = max(request.page or 1, 1)
        pages = max((len(matches) + 4) // 5, 1)
        paging = {
            "page": page,
            "total": len(matches),
            "pages": pages,
            "has_prev": page > 1,
            "has_next": page < pages,
        }
        yield {
            "seq": request.seq,
            **paging,
            "post_ids": ",".join(matches[5 * page - 5 : 5 * page]),
        }


blog_indexed_search = blog_search_requests
