"""Agency payouts and referral payment flows between agencies."""
