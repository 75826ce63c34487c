from __future__ import annotations

from tests.serial.reading import pick


class Library:
    def __init__(self, data):
        self.books = {}
        self.members = {}
        self.holders = {}
        self.decisions = []
        for entry in data.log("console_entries"):
            if entry.kind == "add_book" and entry.isbn is not None:
                self.books.setdefault(entry.isbn, entry)
            elif entry.kind == "add_member" and entry.member_id is not None:
                self.members.setdefault(entry.member_id, entry)
            elif entry.kind in ("borrow", "return"):
                outcome = self.decide(entry)
                holder = self.holders.get(entry.isbn)
                self.decisions.append(
                    pick(
                        entry, "seq kind isbn member_id", outcome=outcome, holder=holder
                    )
                )

    def decide(self, entry):
        if entry.isbn not in self.books or entry.member_id not in self.members:
            return "not_found"
        if entry.kind == "borrow":
            if entry.isbn in self.holders:
                return "unavailable"
            self.holders[entry.isbn] = entry.member_id
            return "borrowed"
        if self.holders.get(entry.isbn) != entry.member_id:
            return "not_holder"
        del self.holders[entry.isbn]
        return "returned"


def library_loan_replay(data):
    return Library(data).decisions


def library_book_status(data):
    library = Library(data)
    borrowed_book_seqs = {library.books[isbn].seq for isbn in library.holders}
    for position, book in enumerate(data.log("console_entries", "add_book"), 1):
        status = "Borrowed" if book.seq in borrowed_book_seqs else "Available"
        yield {"seq": book.seq, "position": position} | pick(
            book, "isbn title author", status=status
        )


def library_member_loans(data):
    library = Library(data)
    for member in data.log("console_entries", "add_member"):
        borrowed_isbns = [
            isbn
            for isbn, holder in library.holders.items()
            if library.members[holder].seq == member.seq
        ]
        titles = " | ".join(library.books[isbn].title or "" for isbn in borrowed_isbns)
        yield pick(
            member, "seq member_id name", loans=len(borrowed_isbns), titles=titles
        )
