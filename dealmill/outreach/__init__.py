"""Account briefings and the email drafts generated from them. Emails are never sent."""
